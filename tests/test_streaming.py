import datetime as dt
import os
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from table_checks import assert_same_rows, tables_dir
from reelrank.session import job_dir
from reelrank.streaming import events as ev


def split_events(spark, source, folder, parts=6):
    """Store the events as several files in arrival order, the way deliveries accumulate."""
    events = spark.read.parquet(os.path.join(source, "rating_events.parquet"))
    sliced = events.withColumn("_slice", F.ntile(parts).over(Window.orderBy("received_at", "event_id")))
    for i in range(1, parts + 1):
        # Appended one after another, so file times follow arrival order.
        sliced.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)
    return folder


HOURS_IN_TIME_SQL = "WITH " + ev.FIRST_DELIVERIES_SQL + """
SELECT date_trunc('hour', rated_at) AS window_start, count(*) AS events FROM first
WHERE rated_at IS NOT NULL AND received_at < date_trunc('hour', rated_at) + INTERVAL 7 HOUR GROUP BY 1"""


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_hourly_counts_hold_all_events_of_their_allowance(spark, which):
    assert_same_rows(ev.stream_hourly_rating_counts(spark, tables_dir(which)), HOURS_IN_TIME_SQL, tables_dir(which))


def test_hourly_counts_over_many_batches(spark, scratch_dir):
    split_events(spark, tables_dir("odd"), os.path.join(scratch_dir, "rating_events.parquet"))
    assert_same_rows(ev.stream_hourly_rating_counts(spark, scratch_dir, files_per_trigger=1), HOURS_IN_TIME_SQL, tables_dir("odd"))


def test_late_event_counts_until_its_hour_closes(spark):
    # Made-up events of 10:05, received within and after the allowance, which ends at 17:00.
    rows = spark.sql("""SELECT timestamp'2026-10-01 10:05:00' AS rated_at, received_at FROM VALUES
        (timestamp'2026-10-01 10:05:01'), (timestamp'2026-10-01 16:20:00'), (timestamp'2026-10-01 17:00:00') AS t(received_at)""")
    assert [r.events for r in ev.hour_counts(rows).collect()] == [2]


def test_a_later_run_takes_new_events_only(spark, scratch_dir):
    source = tables_dir("odd")
    events = os.path.join(scratch_dir, "rating_events.parquet")
    spark.read.parquet(os.path.join(source, "user_ratings.parquet")).write.parquet(os.path.join(scratch_dir, "user_ratings.parquet"))
    stored = spark.read.parquet(os.path.join(source, "rating_events.parquet"))
    half = stored.selectExpr("percentile_approx(unix_micros(received_at), 0.5)").first()[0]
    early = F.unix_micros("received_at") <= half
    batches = []
    for part in (early, ~early):
        stored.where(part).coalesce(1).write.mode("append").parquet(events)
        ev.incremental_rating_means(spark, scratch_dir)
        ev.stream_ingest_with_restart(spark, scratch_dir)
        folder = os.path.join(job_dir(spark, "incremental_rating_means", scratch_dir), "checkpoint", "commits")
        batches.append(sum(name.isdigit() for name in os.listdir(folder.removeprefix("file:"))))
    assert batches == [1, 2]
    assert_same_rows(ev.incremental_rating_means(spark, scratch_dir), ev.INCREMENTAL_RATING_MEANS_SQL, source)
    assert_same_rows(ev.stream_ingest_with_restart(spark, scratch_dir), ev.STREAM_INGEST_WITH_RESTART_SQL, source)


def brute_force_sessions(rows, gap=1800):
    """Sessions by walking each user's events in time order."""
    epoch = dt.datetime(1970, 1, 1)
    out = []
    for user in sorted({r[1] for r in rows}):
        current = None
        for secs, _, rating in sorted((r[2], r[0], r[3]) for r in rows if r[1] == user):
            if current is None or secs - current[1] > gap:
                if current:
                    out.append((user, *current))
                current = [secs, secs, 0, 0]
            current[1] = secs
            current[2] += 1
            current[3] += rating is not None
        out.append((user, *current))
    return sorted((u, epoch + dt.timedelta(seconds=s), epoch + dt.timedelta(seconds=e + gap), n, k)
                  for u, s, e, n, k in out)


def test_sessions_split_over_many_partitions(spark):
    from reelrank.operators.sessions import event_sessions, merge_sessions
    # Made-up events: one heavy user spread over many range partitions, gaps around 30 minutes.
    rows, t = [], 0
    for i in range(400):
        t += 1799 if i % 7 else 1801
        rows.append((i, 1, t, None if i % 11 == 0 else 4.0))
    rows += [(1000 + i, 2, 60 * i, 3.0) for i in range(5)]
    df = spark.createDataFrame(rows, "event_id bigint, user_id bigint, secs long, rating double").selectExpr(
        "event_id", "user_id", "timestamp_seconds(secs) AS rated_at", "rating")
    got = sorted(tuple(r) for r in merge_sessions(event_sessions(df), partitions=16).collect())
    assert got == brute_force_sessions(rows)
    # Every third event comes late and joins sessions that are already there.
    late = F.col("event_id") % 3 == 0
    early = merge_sessions(event_sessions(df.where(~late)), partitions=16)
    assert early.count() > len(got)
    both = merge_sessions(early.unionByName(event_sessions(df.where(late))), partitions=16)
    assert sorted(tuple(r) for r in both.collect()) == got


def test_sessions_over_many_batches(spark, scratch_dir):
    source = tables_dir("sf0.01")
    split_events(spark, source, os.path.join(scratch_dir, "rating_events.parquet"))
    assert_same_rows(ev.stream_user_sessions(spark, scratch_dir, files_per_trigger=1), ev.STREAM_USER_SESSIONS_SQL, source)


def test_sparse_ids_make_a_bounded_number_of_blocks(spark):
    ids = spark.range(-20_000, 20_000).selectExpr("xxhash64(id) AS event_id")
    assert ids.select(ev.id_block()).distinct().count() <= ev.ID_BLOCKS


def test_means_over_many_batches_with_compaction(spark, scratch_dir, monkeypatch):
    source = tables_dir("sf0.01")
    folder = os.path.join(scratch_dir, "tables")
    split_events(spark, source, os.path.join(folder, "rating_events.parquet"))
    import shutil
    # The catalog is read by the ranking job; the same file, copied next to the split events.
    shutil.copy(os.path.join(source, "movie_catalog.parquet"), os.path.join(folder, "movie_catalog.parquet"))
    monkeypatch.setattr(ev, "COMPACT_EVERY", 2)
    assert_same_rows(ev.stream_movie_means(spark, folder, files_per_trigger=1), ev.STREAM_MOVIE_MEANS_SQL, source)
    assert_same_rows(ev.stream_top_rated_by_genre(spark, folder, files_per_trigger=1),
                     ev.STREAM_TOP_RATED_BY_GENRE_SQL, source)
