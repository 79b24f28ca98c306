"""Films that the catalog holds under several ids, as one entry with one mean."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.numbers import half_up_mean
from reelrank.functions.title_keys import title_keys
from reelrank.functions.titles import title_and_year
from reelrank.operators.ratings import rating_sums
from reelrank.sources import tables


def same_films(catalog: DataFrame) -> DataFrame:
    """``film_id, title, year, movie_ids``: ids are one film if year and title key agree.

    Genres play no part.  An id whose title has no letters or numbers is a film of its own.
    """
    title, year = title_and_year("title_year")
    movies = catalog.select("movie_id", title.alias("title"), year.alias("year")).where("title IS NOT NULL AND year IS NOT NULL").distinct()
    keyed = movies.withColumn("key", title_keys("title"))
    alone = F.when(F.col("key") == "", F.col("movie_id"))
    return keyed.groupBy("year", "key", alone.alias("alone")).agg(
        F.min("movie_id").alias("film_id"), F.min_by("title", F.struct("movie_id", "title")).alias("title"),
        F.array_sort(F.collect_set("movie_id")).alias("movie_ids"),
    ).select("film_id", "title", "year", "movie_ids")


def merge_duplicate_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per film with all its ids and the mean of all their ratings.

    Ratings are added up per id first, so a film with very many of them is a few rows in the join.
    """
    films = same_films(tables.movie_catalog(spark, tables_dir))
    sums = rating_sums(tables.user_ratings(spark, tables_dir))
    pooled = (
        films.select("film_id", F.explode("movie_ids").alias("movie_id")).join(sums, "movie_id")
        .groupBy("film_id").agg(F.sum("rating_sum").alias("total"), F.sum("rating_count").alias("ratings"))
    )
    return films.join(pooled, "film_id", "left").select(
        F.col("film_id").alias("movie_id"), "title", "year", "movie_ids",
        F.coalesce("ratings", F.lit(0)).cast("long").alias("ratings"), half_up_mean("total", "ratings").alias("rating"),
    )
