"""Session helpers: where jobs keep checkpoints and their own output.

On a cluster the checkpoint folder must be shared storage, so it is read from the
session (``spark.checkpoint.dir``).  Only a local-mode session without that setting
gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.reelrank.workDir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "reelrank",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session configured the way the jobs expect: AQE on, UTC, no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session, set on the context if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not named:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running reelrank jobs")
        named = tempfile.mkdtemp(prefix="reelrank-checkpoints-")
    sc.setCheckpointDir(named)
    return sc.getCheckpointDir() or named


def work_dir(spark: SparkSession) -> str:
    """Root folder for job outputs and stored tables (shared, like the checkpoints).

    Without a setting of its own it lies in ``spark.checkpoint.dir`` as named, not in the
    folder that Spark adds there for each application, so later applications find it.
    """
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return (spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_dir(spark)).rstrip("/") + "/reelrank-work"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, so a job never has to delete anything to write."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{work_dir(spark)}/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """The fixed folder of a job over one source: a later run goes on where an earlier one stopped."""
    return f"{work_dir(spark)}/{job}/{hashlib.sha1(source.rstrip('/').encode()).hexdigest()[:10]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` to the shared checkpoint folder (survives lost executors)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
