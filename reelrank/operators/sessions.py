"""Sessions of activity: events of one user separated by more than a gap of event time.

A session starts at a user's first event and whenever the gap to the previous event
exceeds the gap; it ends one gap after its last event.  An event alone is a session of its
own, and sessions that touch or overlap are merged, so new events can be merged into
sessions found earlier without reading the earlier events.

The pieces are range-partitioned and sorted by (user, start), so even a user holding a
large share of them is spread over many tasks, and the sorted partitions are checkpointed
so positions stay fixed.  A piece starts a session if all earlier pieces of its user have
ended: within a partition that is a running maximum, and the latest end in earlier
partitions comes from a small table with a row per (partition, user).  Session numbers are
running sums of session starts, offset by the starts of the user in earlier partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.session import reliable_checkpoint


def event_sessions(events: DataFrame, user: str = "user_id", time: str = "rated_at", gap_seconds: int = 1800) -> DataFrame:
    """Each moment of a user's activity as a session of its own."""
    return events.groupBy(user, F.col(time).alias("session_start")).agg(
        (F.first(time) + F.make_interval(secs=F.lit(gap_seconds))).alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count("rating").alias("rated"),
    )


def merge_sessions(pieces: DataFrame, user: str = "user_id", partitions: int | None = None) -> DataFrame:
    """``user, session_start, session_end, events, rated``, with touching sessions merged."""
    keys = [F.col(user).asc(), F.col("session_start").asc(), F.col("session_end").asc()]
    spread = pieces.repartitionByRange(partitions, *keys) if partitions else pieces.repartitionByRange(*keys)
    frozen = reliable_checkpoint(
        spread.sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id()))

    earlier = Window.partitionBy(user).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ends = frozen.groupBy("_part", user).agg(F.max("session_end").alias("_last"))
    ends = ends.select("_part", user, F.max("_last").over(earlier).alias("_carry"))

    local = Window.partitionBy("_part", user).orderBy("_pos")
    ended = F.greatest(F.max("session_end").over(local.rowsBetween(Window.unboundedPreceding, -1)), F.col("_carry"))
    starts = F.when(ended.isNull() | (F.col("session_start") > ended), 1).otherwise(0)
    flagged = reliable_checkpoint(
        frozen.join(ends, ["_part", user]).withColumn("_start", starts)
        .withColumn("_local", F.sum("_start").over(local.rowsBetween(Window.unboundedPreceding, 0))))

    counts = flagged.groupBy("_part", user).agg(F.sum("_start").alias("_starts"))
    offsets = counts.select("_part", user, F.coalesce(F.sum("_starts").over(earlier), F.lit(0)).alias("_offset"))
    numbered = flagged.join(offsets, ["_part", user]).withColumn("_session", F.col("_local") + F.col("_offset"))
    return numbered.groupBy(user, "_session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"),
        F.sum("rated").alias("rated"),
    ).drop("_session")
