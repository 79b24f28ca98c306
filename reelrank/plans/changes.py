"""Which films entered or left each genre's best-rated list, month by month.

A film's mean only changes in months that bring ratings, so its state is kept as spans of months.
The spans are unfolded only over those months in which the film may be on a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions.numbers import cents_to_decimal, half_up_mean, rating_cents
from reelrank.functions.times import text_time
from reelrank.operators.cleaning import clean_movies
from reelrank.operators.ranking import BEST_RATED_ORDER, top_n_per_group
from reelrank.plans.best_rated import BEST_ORDER_SQL, CLEAN_ROWS_SQL, TOP_N
from reelrank.plans.current import text_time_sql
from reelrank.session import reliable_checkpoint
from reelrank.sources import tables

#: Steps of a rating point by which films are counted before any are sorted.
STEPS = 20


def monthly_means(ratings: DataFrame) -> DataFrame:
    """``movie_id, rating, since, until``: the mean of all ratings so far, and the months that end with it.

    Months are numbered from year 0; ``until`` is exclusive and null for the latest mean.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros(text_time(F.col("rated_at"))) / F.lit(86_400_000_000)).cast("int"))
    dated = ratings.where("movie_id IS NOT NULL AND rating IS NOT NULL").select("movie_id", "rating", day.alias("day")).where("day IS NOT NULL")
    months = dated.groupBy("movie_id", (F.year("day") * 12 + F.month("day") - 1).alias("since")).agg(F.sum(rating_cents("rating")).alias("cents"), F.count("*").alias("n"))
    order = Window.partitionBy("movie_id").orderBy("since")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    mean = half_up_mean(cents_to_decimal(F.sum("cents").over(so_far)), F.sum("n").over(so_far))
    return months.select("movie_id", mean.alias("rating"), "since", F.lead("since").over(order).alias("until"))


def lowest_steps(spans: DataFrame, n: int) -> DataFrame:
    """``genre, first, steps``: the lowest step of ratings that the n best films of a genre need, for each month from ``first`` on.

    A span counts once where it begins and once where it ends, not in each of its months. Months
    with fewer than n films have step -1.
    """
    ends = F.explode(F.array(F.struct(F.col("since").alias("month"), F.lit(1).alias("films")), F.struct(F.col("until").alias("month"), F.lit(-1).alias("films")))).alias("end")
    ended = spans.select("genre", "step", ends).groupBy("genre", "step", "end.month").agg(F.sum("end.films").alias("films"))
    order = Window.partitionBy("genre", "step").orderBy("month")
    there = ended.select("genre", "step", F.sum("films").over(order).alias("films"), "month", F.lead("month").over(order).alias("next")).where("films > 0")
    monthly = there.select("genre", "step", "films", F.explode(F.sequence("month", F.col("next") - 1)).alias("month"))
    best_first = Window.partitionBy("genre", "month").orderBy(F.desc("step"))
    counted = monthly.withColumn("so_far", F.sum("films").over(best_first))
    lowest = counted.groupBy("genre", "month").agg(F.coalesce(F.max(F.when(F.col("so_far") >= n, F.col("step"))), F.lit(-1)).alias("step"))
    return lowest.groupBy("genre").agg(F.min("month").alias("first"), F.sort_array(F.collect_list(F.struct("month", "step")))["step"].alias("steps"))


def contenders(spans: DataFrame, n: int) -> DataFrame:
    """The rows of ``spans``, once for each ``month`` in which they reach the lowest step of their genre's n best."""
    # One row for each genre, with a number for each month.
    met = spans.join(F.broadcast(lowest_steps(spans, n)), "genre")
    months = F.filter(F.sequence("since", F.col("until") - 1), lambda month: F.col("step") >= F.get("steps", month - F.col("first")))
    return met.select("movie_id", "rating", "title", "year", "genre", F.explode(months).alias("month"))


def monthly_lists(movies: DataFrame, means: DataFrame, last: int, n: int) -> DataFrame:
    """``month, genre, movie_id, rank, title, rating``: the n best-rated films of each genre at each month's end."""
    spans = means.join(movies, "movie_id").withColumn("until", F.coalesce("until", F.lit(last + 1))).withColumn("step", F.floor(F.col("rating") * STEPS).cast("int"))
    return top_n_per_group(contenders(spans, n), ["month", "genre"], BEST_RATED_ORDER, n).select("month", "genre", "movie_id", "rank", "title", "rating")


def list_changes(movies: DataFrame, ratings: DataFrame, n: int = TOP_N) -> DataFrame:
    """``month, genre, movie_id, change, rank, title, rating`` for films on one of two neighbouring lists only."""
    means = reliable_checkpoint(monthly_means(ratings))
    last = means.agg(F.max("since")).first()[0] or 0
    lists = reliable_checkpoint(monthly_lists(movies, means, last, n))
    before = lists.drop("rating").withColumn("month", F.col("month") + 1).where(F.col("month") <= last)
    key = ["month", "genre", "movie_id"]
    entered = lists.join(before, key, "left_anti").withColumn("change", F.lit("entered"))
    # At most n films leave a list in a month, however many films there are.
    left = F.broadcast(before.join(lists, key, "left_anti").withColumn("change", F.lit("left")))
    at_end = (F.col("month") >= F.col("since")) & (F.col("until").isNull() | (F.col("month") < F.col("until")))
    changed = entered.unionByName(means.join(left, "movie_id").where(at_end).drop("since", "until"))
    first_day = F.make_date(F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"), F.lit(1))
    return changed.select(first_day.alias("month"), "genre", "movie_id", "change", "rank", "title", "rating")


def best_rated_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of the genres' best-rated ten since ratings began."""
    movies = clean_movies(tables.movie_catalog(spark, tables_dir)).select("movie_id", "title", "year", "genre").distinct()
    return list_changes(movies, tables.user_ratings(spark, tables_dir))


BEST_RATED_CHANGES_SQL = "WITH " + CLEAN_ROWS_SQL + f""",
movies AS (SELECT DISTINCT movie_id, title, year, genre FROM clean),
dated AS (SELECT movie_id, rating, CAST(date_trunc('month', {text_time_sql("rated_at")}) AS DATE) AS month FROM user_ratings
          WHERE movie_id IS NOT NULL AND rating IS NOT NULL),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM dated),
sums AS (SELECT movie_id, month, sum(rating) AS total, count(*) AS n FROM dated WHERE month IS NOT NULL GROUP BY ALL),
means AS (SELECT m.month, s.movie_id, CAST((CAST(sum(total) * 20000 AS BIGINT) + sum(n)) // (2 * sum(n)) AS DOUBLE) / 10000 AS rating
          FROM months m JOIN sums s ON s.month <= m.month GROUP BY ALL),
lists AS (SELECT month, genre, movie_id, title, rating, CAST(row_number() OVER (PARTITION BY month, genre ORDER BY {BEST_ORDER_SQL}) AS INTEGER) AS rank
          FROM means JOIN movies USING (movie_id) QUALIFY rank <= 10),
before AS (SELECT * REPLACE (CAST(month + INTERVAL 1 MONTH AS DATE) AS month) FROM lists)
SELECT month, genre, movie_id, 'entered' AS change, rank, title, rating FROM lists ANTI JOIN before USING (month, genre, movie_id)
UNION ALL
SELECT month, genre, movie_id, 'left', rank, title, m.rating
FROM (SELECT * EXCLUDE (rating) FROM before ANTI JOIN lists USING (month, genre, movie_id)) JOIN means m USING (month, movie_id)
"""
