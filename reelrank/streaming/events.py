"""Streaming jobs over ``rating_events``: clients' ratings in arrival (``received_at``) order.

About 1% of events are delivered twice (same ``event_id`` and values, later
``received_at``).  :class:`FirstDeliveries`, a ``foreachBatch`` sink, passes each event
on once: it keeps the earliest copy within the batch and drops events already stored by
earlier batches, so the kept copy is always the first delivery.

Every job writes per-batch outputs keyed by batch id (see :mod:`reelrank.streaming.sinks`),
so a restart from the checkpoint neither loses nor repeats anything.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reelrank.functions.numbers import half_up_mean
from reelrank.operators.cleaning import clean_movies
from reelrank.operators.ranking import BEST_RATED_ORDER, top_n_per_group
from reelrank.operators.ratings import join_means, rating_sums
from reelrank.operators.sessions import event_sessions, merge_sessions
from reelrank.plans.best_rated import CLEAN_ROWS_SQL
from reelrank.schemas import RATING_EVENTS, schema_of
from reelrank.session import job_dir, new_run_dir, reliable_checkpoint
from reelrank.sources import tables
from reelrank.sources.tables import table_path
from reelrank.streaming.sinks import (
    BATCH_COL,
    ensure_folder,
    read_batches,
    stream_files,
    with_batch,
    write_batch_partition,
)

EVENT_COLUMNS = [f.name for f in RATING_EVENTS.fields]
LATE_SCHEMA = schema_of("event_id BIGINT, movie_id BIGINT, rated_at TIMESTAMP, received_at TIMESTAMP, "
                        "delay_seconds BIGINT")
SESSION_SCHEMA = schema_of("user_id BIGINT, session_start TIMESTAMP, session_end TIMESTAMP, events BIGINT, "
                           "rated BIGINT")
SUMS_SCHEMA = schema_of("movie_id BIGINT, rating_sum DECIMAL(38,2), rating_count BIGINT")
RANKED_SCHEMA = schema_of("genre STRING, title STRING, year INT, rating DOUBLE")
HOURLY_SCHEMA = schema_of("window_start TIMESTAMP, events BIGINT, closed BOOLEAN")
MEANS_SCHEMA = schema_of("movie_id BIGINT, rating_count BIGINT, rating DOUBLE")

Handler = Callable[[DataFrame, int], None]


def event_stream(spark: SparkSession, tables_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    return stream_files(spark, table_path(tables_dir, "rating_events"), RATING_EVENTS, files_per_trigger)


def earliest_copies(batch: DataFrame) -> DataFrame:
    """One row per event id: its copy with the smallest ``received_at``."""
    first = F.min_by(F.struct(*EVENT_COLUMNS), F.col("received_at"))
    return batch.groupBy("event_id").agg(first.alias("_e")).select("_e.*")


# Events are stored in blocks of 2^20 consecutive event ids, so that a batch looks up
# earlier deliveries only in the blocks its own ids fall in.  The blocks are numbered in
# a circle, so sparse or hashed ids make no more than this many.
ID_BLOCK_BITS = 20
ID_BLOCKS = 1024
BLOCK_COL = "id_block"
STORED_EVENTS = StructType(list(RATING_EVENTS.fields) + [StructField(BLOCK_COL, LongType(), True)])


def id_block(event_id: str = "event_id") -> Column:
    """One of ``ID_BLOCKS`` blocks, in exact 64-bit integer arithmetic."""
    return F.pmod(F.shiftright(F.col(event_id), ID_BLOCK_BITS), F.lit(ID_BLOCKS).cast("long"))


class FirstDeliveries:
    """``foreachBatch`` sink storing each event's first delivery exactly once.

    Per batch: the earliest copy per event id, minus ids stored by earlier batches,
    written as the batch's partitions of ``events_path`` (by id block and batch id);
    then every handler gets the stored new events of the batch.  Earlier ids are
    read only from the id blocks present in the batch (a partition filter), so the
    lookup grows with the batch rather than with the history.
    """

    def __init__(self, events_path: str, handlers: list[Handler] | None = None):
        self.events_path = events_path
        self.handlers = handlers or []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Used twice below; the batch itself can always be replayed from its offsets.
        earliest = earliest_copies(batch).withColumn(BLOCK_COL, id_block()).persist()
        blocks = [r[BLOCK_COL] for r in earliest.select(BLOCK_COL).distinct().collect()]
        stored = read_batches(spark, self.events_path, STORED_EVENTS)
        seen = stored.where((F.col(BATCH_COL) < batch_id) & F.col(BLOCK_COL).isin(blocks))
        new = earliest.join(seen.select(BLOCK_COL, "event_id"), [BLOCK_COL, "event_id"], "left_anti")
        (new.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BLOCK_COL, BATCH_COL).parquet(self.events_path))
        earliest.unpersist()
        written = read_batches(spark, self.events_path, STORED_EVENTS).where(F.col(BATCH_COL) == batch_id)
        for handler in self.handlers:
            handler(written.select(*EVENT_COLUMNS), batch_id)


STATE_PARTITIONS_CONF = "spark.reelrank.statePartitions"


def run_until_caught_up(stream: DataFrame, handler: Handler, checkpoint: str,
                        output_mode: str = "append") -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``).

    A stateful query keeps as many state partitions as there are shuffle partitions
    when it first starts (the checkpoint then remembers them);
    ``spark.reelrank.statePartitions``, when set, is used for that first start.
    """
    spark = stream.sparkSession
    state_partitions = spark.conf.get(STATE_PARTITIONS_CONF, None)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    if state_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", state_partitions)
    try:
        query = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    query.awaitTermination()


def ingest_first_deliveries(spark: SparkSession, tables_dir: str, run_dir: str,
                            handlers: list[Handler] | None = None, files_per_trigger: int | None = None) -> str:
    """Stream the events into ``<run_dir>/events`` once each; returns that path."""
    events_path = f"{run_dir}/events"
    ensure_events_folder(spark, events_path)
    run_until_caught_up(event_stream(spark, tables_dir, files_per_trigger),
                        FirstDeliveries(events_path, handlers), f"{run_dir}/checkpoint")
    return events_path


def ensure_events_folder(spark: SparkSession, events_path: str) -> None:
    """An empty first-delivery table, partitioned by id block and batch id."""
    empty = spark.createDataFrame([], with_batch(STORED_EVENTS))
    empty.write.mode("append").partitionBy(BLOCK_COL, BATCH_COL).parquet(events_path)


def stored_events(spark: SparkSession, events_path: str) -> DataFrame:
    return read_batches(spark, events_path, STORED_EVENTS).select(*EVENT_COLUMNS)


def stream_dedupe_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event once, with the values of its first delivery."""
    run_dir = new_run_dir(spark, "stream_dedupe_events")
    return stored_events(spark, ingest_first_deliveries(spark, tables_dir, run_dir))


def stream_ingest_with_restart(spark: SparkSession, tables_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Continuous ingest into one table per source; each start goes on where the last one stopped."""
    run_dir = job_dir(spark, "stream_ingest_with_restart", tables_dir)
    return stored_events(spark, ingest_first_deliveries(spark, tables_dir, run_dir, files_per_trigger=files_per_trigger))


def late_events(events: DataFrame, limit_seconds: int = 3600) -> DataFrame:
    """Events received more than ``limit_seconds`` after they happened, with the delay."""
    delay_micros = F.unix_micros("received_at") - F.unix_micros("rated_at")
    return (events.where(F.col("rated_at").isNotNull() & (delay_micros > F.lit(limit_seconds * 1_000_000)))
            .select("event_id", "movie_id", "rated_at", "received_at",
                    F.floor(delay_micros / F.lit(1_000_000)).cast("long").alias("delay_seconds")))


def stream_late_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag first deliveries that arrived more than an hour after they happened."""
    run_dir = new_run_dir(spark, "stream_late_events")
    late_path = f"{run_dir}/late"
    ensure_folder(spark, late_path, LATE_SCHEMA)

    def flag(new: DataFrame, batch_id: int) -> None:
        write_batch_partition(late_events(new), late_path, batch_id)

    ingest_first_deliveries(spark, tables_dir, run_dir, [flag])
    return read_batches(spark, late_path, LATE_SCHEMA).drop(BATCH_COL)


def stream_user_sessions(spark: SparkSession, tables_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Sessions per user, refreshed for the users each batch touches; late events count.

    Each batch merges its events into the stored sessions of the users it touched, so a
    late event can extend a session or join two.  Earlier events are not read again.
    """
    run_dir = new_run_dir(spark, "stream_user_sessions")
    sessions_path = f"{run_dir}/sessions"
    ensure_folder(spark, sessions_path, SESSION_SCHEMA)

    def refresh(new: DataFrame, batch_id: int) -> None:
        dated = new.where(F.col("rated_at").isNotNull())
        earlier = read_batches(spark, sessions_path, SESSION_SCHEMA, before=batch_id)
        known = latest_sessions(earlier.join(dated.select("user_id").distinct(), "user_id", "left_semi"))
        write_batch_partition(merge_sessions(event_sessions(dated).unionByName(known)), sessions_path, batch_id)

    ingest_first_deliveries(spark, tables_dir, run_dir, [refresh], files_per_trigger)
    return latest_sessions(read_batches(spark, sessions_path, SESSION_SCHEMA))


def latest_sessions(sessions: DataFrame) -> DataFrame:
    """The sessions of each user as the last batch that touched the user left them."""
    latest = sessions.groupBy("user_id").agg(F.max(BATCH_COL).alias(BATCH_COL))
    return sessions.join(latest, ["user_id", BATCH_COL], "left_semi").drop(BATCH_COL)


# Every this many batches the per-movie sums are folded into a snapshot, so a fold
# reads one snapshot and at most this many deltas.
COMPACT_EVERY = 8


def _run_mean_deltas(spark: SparkSession, tables_dir: str, run_dir: str,
                     after: Callable[[DataFrame, int], None] | None = None,
                     files_per_trigger: int | None = None) -> str:
    """Ingest first deliveries; each batch stores the rating sums of its new events as a delta.

    Every ``COMPACT_EVERY`` batches the sums so far are also stored as a snapshot.
    ``after`` gets the batch's delta and id once both are written.
    """
    deltas = f"{run_dir}/deltas"
    ensure_folder(spark, deltas, SUMS_SCHEMA)
    ensure_folder(spark, f"{deltas}_snapshots", SUMS_SCHEMA)

    def apply(new: DataFrame, batch_id: int) -> None:
        write_batch_partition(rating_sums(new), deltas, batch_id)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            write_batch_partition(folded_sums(spark, deltas, upto=batch_id), f"{deltas}_snapshots", batch_id)
        if after is not None:
            after(read_batches(spark, deltas, SUMS_SCHEMA).where(F.col(BATCH_COL) == batch_id), batch_id)

    ingest_first_deliveries(spark, tables_dir, run_dir, [apply], files_per_trigger)
    return deltas


def folded_sums(spark: SparkSession, deltas: str, upto: int | None = None) -> DataFrame:
    """Per-movie state after every batch up to ``upto``: latest snapshot plus later deltas."""
    snapshots = read_batches(spark, f"{deltas}_snapshots", SUMS_SCHEMA)
    if upto is not None:
        snapshots = snapshots.where(F.col(BATCH_COL) < upto)
    last = snapshots.agg(F.max(BATCH_COL)).first()[0]
    log = read_batches(spark, deltas, SUMS_SCHEMA)
    if upto is not None:
        log = log.where(F.col(BATCH_COL) <= upto)
    if last is not None:
        log = log.where(F.col(BATCH_COL) > last).unionByName(snapshots.where(F.col(BATCH_COL) == last))
    return log.groupBy("movie_id").agg(F.sum("rating_sum").cast("decimal(38,2)").alias("rating_sum"),
                                       F.sum("rating_count").alias("rating_count"))


def mean_columns(sums: DataFrame) -> DataFrame:
    return sums.select("movie_id", "rating_count", half_up_mean("rating_sum", "rating_count").alias("rating"))


def stream_movie_means(spark: SparkSession, tables_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Per-movie mean of streamed ratings; each batch writes the new means of the films it touched."""
    run_dir = new_run_dir(spark, "stream_movie_means")
    changes = f"{run_dir}/mean_changes"
    ensure_folder(spark, changes, MEANS_SCHEMA)
    deltas = f"{run_dir}/deltas"

    def publish(delta: DataFrame, batch_id: int) -> None:
        touched = folded_sums(spark, deltas, upto=batch_id).join(delta.select("movie_id"), "movie_id", "left_semi")
        write_batch_partition(mean_columns(touched), changes, batch_id)

    _run_mean_deltas(spark, tables_dir, run_dir, publish, files_per_trigger)
    log = read_batches(spark, changes, MEANS_SCHEMA)
    latest = F.max_by(F.struct("rating_count", "rating"), F.col(BATCH_COL))
    return log.groupBy("movie_id").agg(latest.alias("_m")).select("movie_id", "_m.rating_count", "_m.rating")


def stream_top_rated_by_genre(spark: SparkSession, tables_dir: str,
                              files_per_trigger: int | None = None) -> DataFrame:
    """Live best-rated ten per genre: the ranking is refreshed after every batch of events."""
    run_dir = new_run_dir(spark, "stream_top_rated_by_genre")
    ranking_path = f"{run_dir}/ranking"
    ensure_folder(spark, ranking_path, RANKED_SCHEMA)
    movies = reliable_checkpoint(clean_movies(tables.movie_catalog(spark, tables_dir)))
    deltas = f"{run_dir}/deltas"

    def refresh(_: DataFrame, batch_id: int) -> None:
        sums = folded_sums(spark, deltas, upto=batch_id)
        means = sums.select("movie_id", half_up_mean("rating_sum", "rating_count").alias("rating"))
        top = top_n_per_group(join_means(movies, means), ["genre"], BEST_RATED_ORDER, 10)
        write_batch_partition(top.select("genre", "title", "year", "rating"), ranking_path, batch_id)

    _run_mean_deltas(spark, tables_dir, run_dir, refresh, files_per_trigger)
    ranking = read_batches(spark, ranking_path, RANKED_SCHEMA)
    last = ranking.agg(F.max(BATCH_COL).alias(BATCH_COL))
    return ranking.join(last, BATCH_COL, "left_semi").drop(BATCH_COL)


HOUR_MICROS = 3_600_000_000


def hour_counts(events: DataFrame, allowed_hours: int = 6) -> DataFrame:
    """Events per UTC hour of event time, without those received after the hour's allowance."""
    hour = F.unix_micros("rated_at") - F.pmod(F.unix_micros("rated_at"), F.lit(HOUR_MICROS))
    in_time = F.unix_micros("received_at") < hour + F.lit((1 + allowed_hours) * HOUR_MICROS)
    return (events.where(F.col("rated_at").isNotNull() & in_time)
            .groupBy(F.timestamp_micros(hour).alias("window_start")).agg(F.count(F.lit(1)).alias("events")))


def stream_hourly_rating_counts(spark: SparkSession, tables_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Events per hour of event time, each hour closed after a six-hour allowance for late events.

    Whether an event counts depends on its own two times alone, not on the batch that it
    comes in.  A batch adds its events to the open hours and closes those whose allowance
    the latest arrival has passed; closed hours are not read again.  Hours still open when
    the stream has caught up are part of the result.
    """
    run_dir, allowed_hours = new_run_dir(spark, "stream_hourly_rating_counts"), 6
    hours = f"{run_dir}/hours"
    ensure_folder(spark, hours, HOURLY_SCHEMA)

    def add(new: DataFrame, batch_id: int) -> None:
        earlier = read_batches(spark, hours, HOURLY_SCHEMA, before=batch_id)
        last = earlier.agg(F.max(BATCH_COL)).first()[0]
        still_open = earlier.where((F.col(BATCH_COL) == F.lit(last)) & ~F.col("closed")).select("window_start", "events")
        latest = new.agg(F.max(F.unix_micros("received_at"))).first()[0]
        ends = F.unix_micros("window_start") + F.lit((1 + allowed_hours) * HOUR_MICROS)
        summed = still_open.unionByName(hour_counts(new, allowed_hours)).groupBy("window_start").agg(F.sum("events").alias("events"))
        write_batch_partition(summed.withColumn("closed", F.coalesce(ends <= F.lit(latest), F.lit(False))), hours, batch_id)

    ingest_first_deliveries(spark, tables_dir, run_dir, [add], files_per_trigger)
    found = read_batches(spark, hours, HOURLY_SCHEMA)
    last = found.agg(F.max(BATCH_COL)).first()[0]
    # An event that arrives out of order can open a closed hour again, hence the sum.
    return (found.where(F.col("closed") | (F.col(BATCH_COL) == F.lit(last)))
            .groupBy("window_start").agg(F.sum("events").alias("events")))


def incremental_rating_means(spark: SparkSession, tables_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Per-movie sums and counts of the stored ratings, kept current as rating events stream in.

    The state of a source stays in one folder.  The sums of ``user_ratings`` are its first
    snapshot, counted once; each batch adds the sums of its first deliveries under its batch
    id, and snapshots fold them.  A later run takes new events only, and a replayed batch
    replaces what it wrote before.
    """
    run_dir = job_dir(spark, "incremental_rating_means", tables_dir)
    snapshots = f"{run_dir}/deltas_snapshots"
    ensure_folder(spark, snapshots, SUMS_SCHEMA)
    if read_batches(spark, snapshots, SUMS_SCHEMA).isEmpty():
        write_batch_partition(rating_sums(tables.user_ratings(spark, tables_dir)), snapshots, -1)
    sums = folded_sums(spark, _run_mean_deltas(spark, tables_dir, run_dir, files_per_trigger=files_per_trigger))
    return sums.select("movie_id", "rating_sum", "rating_count", half_up_mean("rating_sum", "rating_count").alias("rating"))


# ---------------------------------------------------------------------------
# Result SQL (DuckDB dialect): final results over the whole stream.

FIRST_DELIVERIES_SQL = """
first AS (SELECT * FROM rating_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1)"""

STREAM_DEDUPE_EVENTS_SQL = "WITH " + FIRST_DELIVERIES_SQL + " SELECT * FROM first"
STREAM_INGEST_WITH_RESTART_SQL = STREAM_DEDUPE_EVENTS_SQL

STREAM_MEANS_SQL = """
smeans AS (
  SELECT movie_id, count(rating) AS rating_count,
         CAST((CAST(sum(rating) * 20000 AS BIGINT) + count(rating)) // (2 * count(rating)) AS DOUBLE) / 10000
           AS rating
  FROM first WHERE rating IS NOT NULL GROUP BY movie_id)"""

STREAM_MOVIE_MEANS_SQL = "WITH " + FIRST_DELIVERIES_SQL + "," + STREAM_MEANS_SQL + " SELECT * FROM smeans"

STREAM_LATE_EVENTS_SQL = "WITH " + FIRST_DELIVERIES_SQL + """
SELECT event_id, movie_id, rated_at, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(rated_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM first
WHERE rated_at IS NOT NULL AND epoch_us(received_at) - epoch_us(rated_at) > 3600000000
"""

STREAM_USER_SESSIONS_SQL = "WITH " + FIRST_DELIVERIES_SQL + """,
marked AS (
  SELECT *, CASE WHEN lag(rated_at) OVER w IS NULL
                   OR epoch_us(rated_at) - epoch_us(lag(rated_at) OVER w) > 1800000000 THEN 1 ELSE 0 END AS s
  FROM first WHERE rated_at IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY rated_at, event_id)),
numbered AS (
  SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY rated_at, event_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM marked)
SELECT user_id, min(rated_at) AS session_start, max(rated_at) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS events, count(rating) AS rated
FROM numbered GROUP BY user_id, sid
"""

INCREMENTAL_RATING_MEANS_SQL = "WITH " + FIRST_DELIVERIES_SQL + """,
counted AS (
  SELECT movie_id, rating FROM user_ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL
  UNION ALL SELECT movie_id, rating FROM first WHERE rating IS NOT NULL)
SELECT movie_id, CAST(sum(rating) AS DECIMAL(38,2)) AS rating_sum, count(*) AS rating_count,
       CAST((CAST(sum(rating) * 20000 AS BIGINT) + count(*)) // (2 * count(*)) AS DOUBLE) / 10000 AS rating
FROM counted GROUP BY movie_id
"""


STREAM_TOP_RATED_BY_GENRE_SQL = "WITH " + FIRST_DELIVERIES_SQL + "," + STREAM_MEANS_SQL + "," + CLEAN_ROWS_SQL + """
SELECT genre, title, year, rating FROM clean JOIN smeans USING (movie_id)
QUALIFY row_number() OVER (PARTITION BY genre ORDER BY rating DESC, year DESC, title, movie_id) <= 10
"""
