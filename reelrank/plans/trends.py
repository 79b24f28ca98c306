"""Which films gain ratings from one week to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.ranking import top_n_per_group
from reelrank.sources import tables

TREND_ORDER = (("growth", "desc"), ("events", "desc"), ("movie_id", "asc"))


def first_deliveries(events: DataFrame) -> DataFrame:
    """``movie_id, rated_at`` of each event as it was first received."""
    return (
        events.groupBy("event_id").agg(F.min(F.struct("received_at", "movie_id", "rated_at")).alias("first"))
        .select("first.movie_id", "first.rated_at")
    )


def weekly_growth(events: DataFrame) -> DataFrame:
    """``week_start, movie_id, events, previous_events, growth`` for weeks that start on Monday.

    Each week's count is also put down for the week after it, so one sum takes the place of a
    join of neighbouring weeks.  Events count in the week of their rating, however late they came.
    """
    weeks = (
        first_deliveries(events).where("rated_at IS NOT NULL")
        .groupBy(F.to_date(F.date_trunc("week", "rated_at")).alias("week"), "movie_id").agg(F.count("*").alias("n"))
    )
    none = F.lit(0).cast("long")
    own = F.struct(F.col("week").alias("week_start"), F.col("n").alias("events"), none.alias("previous_events"))
    after = F.struct(F.date_add("week", 7).alias("week_start"), none.alias("events"), F.col("n").alias("previous_events"))
    counts = weeks.select("movie_id", F.inline(F.array(own, after))).groupBy("week_start", "movie_id").agg(
        F.sum("events").alias("events"), F.sum("previous_events").alias("previous_events"))
    return counts.withColumn("growth", F.col("events") - F.col("previous_events"))


def trending_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten films of each week whose ratings grew most over the week before."""
    growing = weekly_growth(tables.rating_events(spark, tables_dir)).where("growth > 0")
    ranked = top_n_per_group(growing, ["week_start"], TREND_ORDER, 10)
    titles = tables.movie_catalog(spark, tables_dir).select("movie_id", "title_year").dropDuplicates(["movie_id"])
    return ranked.join(titles, "movie_id", "left").select("week_start", "rank", "movie_id", "title_year", "events", "previous_events")


TRENDING_MOVIES_SQL = """
WITH firsts AS (
  SELECT movie_id, rated_at FROM rating_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, movie_id, rated_at NULLS FIRST) = 1
),
weeks AS (SELECT CAST(date_trunc('week', rated_at) AS DATE) AS week_start, movie_id, count(*) AS events
          FROM firsts WHERE rated_at IS NOT NULL GROUP BY ALL),
growth AS (SELECT w.*, coalesce(p.events, 0) AS previous_events
           FROM weeks w LEFT JOIN weeks p ON p.movie_id = w.movie_id AND p.week_start = w.week_start - INTERVAL 7 DAY)
SELECT week_start, CAST(row_number() OVER (PARTITION BY week_start ORDER BY events - previous_events DESC, events DESC, movie_id) AS INTEGER) AS rank,
       movie_id, (SELECT min(title_year) FROM movie_catalog c WHERE c.movie_id = growth.movie_id) AS title_year, events, previous_events
FROM growth WHERE events > previous_events QUALIFY rank <= 10
"""
