"""Estimates and rating models: sketch-based counts and medians, rating offsets, predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.biases import fit_biases
from reelrank.operators.cleaning import clean_movies
from reelrank.operators.estimates import approx_distinct_by, approx_median_by
from reelrank.operators.genre_inference import suggest_genres, tagged_genres
from reelrank.operators.recommend import recommend_unseen
from reelrank.operators.ratings import movie_means
from reelrank.session import new_run_dir
from reelrank.functions.titles import NO_GENRES
from reelrank.sources import tables
from reelrank.streaming.events import earliest_copies

# Ratings given from this instant on (2026-01-01 UTC, epoch seconds) are held out.
HOLD_OUT_FROM = 1767225600
LOWEST, HIGHEST = 0.5, 5.0


def approx_distinct_raters_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct raters per movie (every rating row counts, null ratings too)."""
    ratings = tables.user_ratings(spark, tables_dir).where(F.col("movie_id").isNotNull())
    return approx_distinct_by(ratings, ["movie_id"], "user_id", "raters")


def approx_median_mean_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median of the movie means of each genre, each movie counted once."""
    genres = clean_movies(tables.movie_catalog(spark, tables_dir)).select("genre", "movie_id").distinct()
    rated = genres.join(movie_means(tables.user_ratings(spark, tables_dir)), "movie_id")
    return approx_median_by(rated, ["genre"], "rating", "median_mean")


def approx_daily_active_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct raters per UTC day of event time, each event once (first delivery)."""
    events = earliest_copies(tables.rating_events(spark, tables_dir)).where(F.col("rated_at").isNotNull())
    # The UTC calendar day, whatever the session time zone.
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("rated_at") / F.lit(86_400_000_000)).cast("int"))
    daily = events.select(utc_day.alias("day"), "user_id")
    return approx_distinct_by(daily, ["day"], "user_id", "users")


def fit_rating_biases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie offsets after ten alternating sweeps, with the baseline they give."""
    mu, movie_biases, _ = fit_biases(tables.user_ratings(spark, tables_dir))
    return movie_biases.select("movie_id", "ratings", "movie_bias",
                               (F.lit(mu) + F.col("movie_bias")).alias("baseline"))


def split_by_time(ratings: DataFrame, hold_out_from: int = HOLD_OUT_FROM) -> tuple[DataFrame, DataFrame]:
    """``(train, test)`` of usable ratings: a movie, a rating and an epoch-seconds time."""
    usable = ratings.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull()
                           & F.col("rated_at").rlike(r"^[0-9]+\z"))
    at = F.col("rated_at").try_cast("decimal(38,0)")
    return usable.where(at < hold_out_from), usable.where(at >= hold_out_from)


def predict_with_biases(rows: DataFrame, mu: float, movie_biases: DataFrame, user_biases: DataFrame) -> DataFrame:
    """``mu + b_m + b_u`` clipped to the rating scale; unknown movies or users add nothing."""
    joined = (rows.join(movie_biases.select("movie_id", "movie_bias"), "movie_id", "left")
              .join(user_biases, "user_id", "left"))
    raw = F.lit(mu) + F.coalesce(F.col("movie_bias"), F.lit(0.0)) + F.coalesce(F.col("user_bias"), F.lit(0.0))
    return joined.withColumn("prediction", F.least(F.greatest(raw, F.lit(LOWEST)), F.lit(HIGHEST)))


def predict_held_out_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit movie and user offsets on ratings before 2026 and predict every 2026 rating.

    The fitted model (global mean, movie and user offsets) is stored under the run
    folder before it is applied.
    """
    train, test = split_by_time(tables.user_ratings(spark, tables_dir))
    mu, movie_biases, user_biases = fit_biases(train)
    model_dir = new_run_dir(spark, "rating_model")
    movie_biases.write.parquet(f"{model_dir}/movie_biases")
    user_biases.write.parquet(f"{model_dir}/user_biases")
    spark.createDataFrame([(mu,)], "mu double").write.parquet(f"{model_dir}/global_mean")
    stored_movies = spark.read.parquet(f"{model_dir}/movie_biases")
    stored_users = spark.read.parquet(f"{model_dir}/user_biases")
    predicted = predict_with_biases(test, mu, stored_movies, stored_users)
    return predicted.select("user_id", "movie_id", "rated_at", "rating", "prediction")


def infer_missing_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggested genres for films tagged '(no genres listed)', learned from the tagged films."""
    catalog = tables.movie_catalog(spark, tables_dir)
    targets = (catalog.where(F.col("genres") == NO_GENRES).select("movie_id", "title_year")
               .dropDuplicates(["movie_id"]))
    return suggest_genres(catalog, tables.user_ratings(spark, tables_dir), targets, tagged_genres(catalog))


def recommend_movies_for_users(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Ten unseen catalog films per rater, best predicted first, from offsets fitted on all ratings."""
    ratings = tables.user_ratings(spark, tables_dir)
    mu, movie_biases, user_biases = fit_biases(ratings)
    films = tables.movie_catalog(spark, tables_dir).select("movie_id")
    return recommend_unseen(ratings, films, mu, movie_biases, user_biases, n)


# ---------------------------------------------------------------------------
# Result SQL (DuckDB dialect) of the offset fit: the ten sweeps unrolled.

def _bias_sweeps_sql(sweeps: int = 10) -> str:
    parts = ["""r AS (SELECT user_id, movie_id, CAST(rating AS DOUBLE) AS r FROM user_ratings
           WHERE movie_id IS NOT NULL AND rating IS NOT NULL)""",
             "mu AS (SELECT avg(r) AS mu FROM r)",
             "u0 AS (SELECT DISTINCT user_id, CAST(0 AS DOUBLE) AS bu FROM r)"]
    for k in range(1, sweeps + 1):
        parts.append(f"""m{k} AS (SELECT movie_id, count(*) AS n, sum(r.r - mu.mu - u{k - 1}.bu) / (25 + count(*)) AS bm
          FROM r JOIN u{k - 1} USING (user_id), mu GROUP BY movie_id)""")
        parts.append(f"""u{k} AS (SELECT user_id, sum(r.r - mu.mu - m{k}.bm) / (10 + count(*)) AS bu
          FROM r JOIN m{k} USING (movie_id), mu GROUP BY user_id)""")
    return ("WITH " + ",\n".join(parts) +
            f"\nSELECT movie_id, n AS ratings, bm AS movie_bias, mu + bm AS baseline FROM m{sweeps}, mu")


FIT_RATING_BIASES_SQL = _bias_sweeps_sql()
