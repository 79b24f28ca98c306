"""Titles that a search box suggests for what a user has typed so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.title_keys import words_of_titles
from reelrank.operators.ranking import top_n_per_group
from reelrank.operators.ratings import rating_sums
from reelrank.functions.titles import is_untagged, title_and_year
from reelrank.sources import store, tables

SUGGESTIONS_DDL = "beginning STRING, rank INT, movie_id BIGINT, title STRING, year INT, ratings BIGINT"


def suggestions(catalog: DataFrame, ratings: DataFrame, n: int = 10) -> DataFrame:
    """``beginning, rank, movie_id, title, year, ratings``: the n most-rated films with a word that begins so.

    A film counts once for each beginning, however many of its words have it.
    """
    title, year = title_and_year("title_year")
    movies = catalog.where(~is_untagged("genres")).select("movie_id", title.alias("title"), year.alias("year")).where("title IS NOT NULL AND year IS NOT NULL").distinct()
    counts = rating_sums(ratings).select("movie_id", F.col("rating_count").alias("ratings"))
    rated = movies.join(counts, "movie_id", "left").withColumn("ratings", F.coalesce("ratings", F.lit(0)).cast("long"))
    beginnings = F.transform(words_of_titles("title"), lambda w: F.transform(F.sequence(F.lit(1), F.length(w)), lambda k: F.left(w, k)))
    typed = rated.select("*", F.explode(F.array_distinct(F.flatten(beginnings))).alias("beginning"))
    return top_n_per_group(typed, ["beginning"], (("ratings", "desc"), ("movie_id", "asc")), n)


def search_box_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the ten suggestions of every beginning, in buckets, so that one is found without reading all."""
    database = store.ensure_database(spark, store.store_for(tables_dir, "reelrank_suggestions"))
    store.recreate_table(spark, database, "suggestions", SUGGESTIONS_DDL, bucketed_by="beginning")
    found = suggestions(tables.movie_catalog(spark, tables_dir), tables.user_ratings(spark, tables_dir))
    return store.overwrite_table(found, database, "suggestions", "beginning")
