"""Stored tables: landing and clean tables in a database, upserts and per-file loads.

Tables are Parquet tables of a database whose location lies under the job's work
folder (shared storage on a cluster).  Each table has a fixed path there, and a later
application attaches to the files that it finds.  Writes replace whole tables or whole table
partitions, so rerunning a job gives the same tables rather than doubled rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.session import reliable_checkpoint, work_dir

DEFAULT_DATABASE = "reelrank"
# Prefix of the database holding a source folder's landing tables and their reports.
LANDING_DATABASE = "reelrank_landing"

LANDING_MOVIES_DDL = "movie_id BIGINT, title_year STRING, genres STRING"
LANDING_RATINGS_DDL = "user_id BIGINT, movie_id BIGINT, rating DECIMAL(5,2), rated_at STRING"
CLEAN_MOVIES_DDL = "id BIGINT, movie_id BIGINT, title STRING, year INT, genre STRING"
CLEAN_RATINGS_DDL = "movie_id BIGINT, rating DOUBLE"
CATALOG_DDL = "movie_id BIGINT, title_year STRING, genres STRING"
LANDED_RATING_LINES_DDL = ("line_no BIGINT, user_id BIGINT, movie_id BIGINT, rating DECIMAL(5,2), "
                           "rated_at STRING, file_name STRING")
LOADED_FILES_DDL = "file_name STRING, rows BIGINT"
QUARANTINE_DDL = "file_name STRING, line_no BIGINT, line STRING"
BAD_RATING_LINES_DDL = "line_no BIGINT, line STRING, file_name STRING"


def store_for(tables_dir: str, prefix: str = DEFAULT_DATABASE) -> str:
    """Database name of the stored tables fed from one source folder, a local path or any URI."""
    digest = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{prefix}_{digest}"


def qualified(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def database_path(spark: SparkSession, database: str) -> str:
    return f"{work_dir(spark)}/warehouse/{database}.db"


def ensure_database(spark: SparkSession, database: str = DEFAULT_DATABASE) -> str:
    """Create the database if absent, located under the work folder."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{database_path(spark, database)}'")
    return database


BUCKETS_CONF = "spark.reelrank.buckets"
# Buckets when the session does not say; size it to the data on a cluster.
DEFAULT_BUCKETS = 16


def bucket_count(spark: SparkSession) -> int:
    """Buckets of the stored clean tables: ``spark.reelrank.buckets``, else 16."""
    return int(spark.conf.get(BUCKETS_CONF, None) or DEFAULT_BUCKETS)


def recreate_table(spark: SparkSession, database: str, table: str, ddl: str,
                   partitioned_by: str | None = None, bucketed_by: str | None = None, using: str = "parquet") -> str:
    """Define a table anew; :func:`overwrite_table` then replaces the rows of earlier runs.

    ``bucketed_by`` clusters the rows into :func:`bucket_count` buckets of that key, so
    two tables bucketed alike join on it without a shuffle.
    """
    spark.sql(f"DROP TABLE IF EXISTS {qualified(database, table)}")
    return ensure_table(spark, database, table, ddl, partitioned_by, bucketed_by, using=using)


def ensure_table(spark: SparkSession, database: str, table: str, ddl: str,
                 partitioned_by: str | None = None, bucketed_by: str | None = None,
                 buckets: int | None = None, using: str = "parquet") -> str:
    """Attach to the table at its fixed path, with the rows of earlier applications; create it if absent.

    ``buckets`` is the number that the stored files were written with, where it isn't
    :func:`bucket_count`.
    """
    name = qualified(database, table)
    if spark.catalog.tableExists(name):
        return name
    partitions = f" PARTITIONED BY ({partitioned_by})" if partitioned_by else ""
    buckets = f" CLUSTERED BY ({bucketed_by}) INTO {buckets or bucket_count(spark)} BUCKETS" if bucketed_by else ""
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING {using}{partitions}{buckets} LOCATION '{database_path(spark, database)}/{table}'")
    if partitioned_by:
        spark.table(name).limit(0).write.insertInto(name)  # makes the folder where there is none yet
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return name


def overwrite_table(df: DataFrame, database: str, table: str, bucketed_by: str | None = None) -> DataFrame:
    """Replace the table's rows with ``df`` (columns matched by name) and return the table.

    For a table bucketed by ``bucketed_by`` the rows are first hash-partitioned into
    the bucket count by that key, so each task writes one file per bucket.
    """
    spark = df.sparkSession
    name = qualified(database, table)
    columns = spark.table(name).columns
    rows = df.select(*columns)
    if bucketed_by:
        rows = rows.repartition(bucket_count(spark), bucketed_by)
    rows.write.insertInto(name, overwrite=True)
    spark.sql(f"REFRESH TABLE {name}")
    return spark.table(name)


def row_counts(spark: SparkSession, database: str, names: list[str]) -> DataFrame:
    """``table_name, row_count`` for the given tables of the database."""
    parts = [spark.table(qualified(database, n)).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def upsert_by_key(spark: SparkSession, database: str, table: str, updates: DataFrame, key: str) -> DataFrame:
    """Replace rows whose ``key`` occurs in ``updates`` and add the new keys.

    ``updates`` must hold one row per key.  The merged table is checkpointed before
    it overwrites the table it was read from, so the write never reads its own output.
    """
    current = spark.table(qualified(database, table))
    kept = current.join(updates.select(key), key, "left_anti")
    merged = reliable_checkpoint(kept.unionByName(updates.select(*current.columns)))
    return overwrite_table(merged, database, table)


def load_files_once(spark: SparkSession, database: str, table: str, ledger: str,
                    records: DataFrame, files: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Load the delivered files not yet in the ledger, each file all or nothing.

    ``records`` are the parsed rows, ``files`` the names of every delivered file
    (a file may have no valid row).  The table is partitioned by file; the pending
    files' partitions are replaced whole by one dynamic-partition overwrite, and
    only then are the files recorded in the ledger.  A stop between the two steps
    makes the rerun replace those partitions again, so no file is ever loaded twice
    or left half loaded, and a rerun after completion loads nothing.
    """
    loaded = spark.table(qualified(database, ledger)).select(file_col)
    pending_files = files.select(file_col).distinct().join(loaded, file_col, "left_anti")
    pending = reliable_checkpoint(records.join(pending_files, file_col, "left_semi"))
    replace_partitions(pending, database, table)
    counts = pending.groupBy(file_col).agg(F.count(F.lit(1)).alias("rows"))
    done = reliable_checkpoint(pending_files.join(counts, file_col, "left").select(
        file_col, F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")))
    done.write.insertInto(qualified(database, ledger))
    return spark.table(qualified(database, table))


def replace_partitions(df: DataFrame, database: str, table: str) -> None:
    """Replace the table partitions that ``df`` has rows for, and leave the others."""
    spark, name = df.sparkSession, qualified(database, table)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.select(*spark.table(name).columns).write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    spark.sql(f"REFRESH TABLE {name}")
