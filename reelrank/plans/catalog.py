"""Catalog and rating jobs: cleaning rules, means, rating state, coverage and quality reports.

All aggregations here are partial + final, so the hot movie (a large share of all
ratings) and heavy raters cost one partial row per task before any shuffle.
Distinct counts use Spark's expand-based plan, which aggregates by (group, value)
first and so spreads a big group over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions.numbers import half_up_mean
from reelrank.functions.titles import TRAILING_YEAR, is_untagged
from reelrank.operators.cleaning import clean_movies as clean_catalog
from reelrank.operators.cleaning import split_genres_recursive as peel_genres
from reelrank.operators.ratings import movie_means, rating_sums, usable_ratings
from reelrank.operators.search import Search
from reelrank.plans import best_rated
from reelrank.plans.best_rated import CLEAN_ROWS_SQL, MEANS_SQL
from reelrank.session import reliable_checkpoint
from reelrank.sources import store, tables


def clean_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per movie and genre with parsed title and year (trailing four-digit year)."""
    return clean_catalog(tables.movie_catalog(spark, tables_dir), "trailing")


def clean_movies_first_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaning with the first four-digit parenthesized year anywhere in the field."""
    return clean_catalog(tables.movie_catalog(spark, tables_dir), "first")


def clean_movies_any_digits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaning that accepts a trailing parenthesized year of any number of digits."""
    return clean_catalog(tables.movie_catalog(spark, tables_dir), "any_digits")


def clean_movies_remove_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaning that deletes every ``" (year)"`` from the raw title."""
    return clean_catalog(tables.movie_catalog(spark, tables_dir), "remove_year")


def split_genres_recursive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows built by a recursive CTE that peels one genre per step."""
    return peel_genres(tables.movie_catalog(spark, tables_dir))


def movie_mean_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating of every rated movie, half up to four places."""
    return movie_means(tables.user_ratings(spark, tables_dir))


def rating_sum_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mergeable per-movie ``rating_sum`` and ``rating_count``."""
    return rating_sums(tables.user_ratings(spark, tables_dir))


def catalog_ids(catalog: DataFrame) -> DataFrame:
    """Distinct movie ids of every catalog row, usable or not."""
    return catalog.select("movie_id").where(F.col("movie_id").isNotNull()).distinct()


def orphan_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings naming a movie absent from the catalog: rows and distinct users per movie."""
    ratings = tables.user_ratings(spark, tables_dir)
    catalog = tables.movie_catalog(spark, tables_dir)
    # Aggregate first: the anti-join then sees one row per movie, however hot the movie.
    per_movie = ratings.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.countDistinct("user_id").alias("users"))
    return per_movie.join(catalog_ids(catalog), "movie_id", "left_anti")


def rated_ids(ratings: DataFrame) -> DataFrame:
    return usable_ratings(ratings).select("movie_id").distinct()


def unrated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean catalog movies without any usable rating."""
    clean = clean_catalog(tables.movie_catalog(spark, tables_dir))
    unrated = clean.join(rated_ids(tables.user_ratings(spark, tables_dir)), "movie_id", "left_anti")
    return unrated.select("movie_id", "title", "year").distinct()


def most_rated_movies(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The movies with the most usable ratings, with a catalog title where one exists."""
    ratings = tables.user_ratings(spark, tables_dir)
    counts = (ratings.where(F.col("movie_id").isNotNull())
              .groupBy("movie_id").agg(F.count("rating").alias("ratings")))
    # At most ``top`` rows, stored once so the ratings are aggregated a single time.
    leaders = reliable_checkpoint(counts.orderBy(F.desc("ratings"), F.asc("movie_id")).limit(top))
    catalog = tables.movie_catalog(spark, tables_dir)
    # The leaders are at most ``top`` rows, so broadcasting them is bounded.
    titles = (catalog.join(F.broadcast(leaders.select("movie_id")), "movie_id", "left_semi")
              .groupBy("movie_id").agg(F.min("title_year").alias("title_year")))
    ranked = leaders.join(titles, "movie_id", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("ratings"), F.asc("movie_id"))).cast("int"))
    return ranked.select("rank", "movie_id", "ratings", "title_year").orderBy("rank")


def genre_movie_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct clean movies per genre and how many of them have a usable rating."""
    clean = clean_catalog(tables.movie_catalog(spark, tables_dir)).select("genre", "movie_id")
    rated = rated_ids(tables.user_ratings(spark, tables_dir)).withColumn("_rated", F.lit(True))
    joined = clean.join(rated, "movie_id", "left")
    return joined.groupBy("genre").agg(
        F.countDistinct("movie_id").alias("movies"),
        F.countDistinct(F.when(F.col("_rated"), F.col("movie_id"))).alias("rated_movies"),
    )


def genre_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre: rated movies, the ratings behind them, and the average of their means."""
    clean = clean_catalog(tables.movie_catalog(spark, tables_dir)).select("genre", "movie_id").distinct()
    sums = rating_sums(tables.user_ratings(spark, tables_dir))
    means = movie_means_from(sums)
    joined = clean.join(means, "movie_id")
    return joined.groupBy("genre").agg(
        F.count(F.lit(1)).alias("rated_movies"),
        F.sum("rating_count").alias("ratings"),
        F.avg("rating").alias("mean_of_means"),
    )


def movie_means_from(sums: DataFrame) -> DataFrame:
    """Means next to the counts they come from."""
    return sums.select("movie_id", "rating_count", half_up_mean("rating_sum", "rating_count").alias("rating"))


# Ratings on the usual scale: half stars from 0.5 to 5.0.
HALF_STAR_SCALE = [x / 2 for x in range(1, 11)]
#: Ratings that one task of the quality report groups, on average.
GROUPED_ROWS = 1_000_000


def rating_quality(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """One-row validation summary of landed ratings."""
    on_scale = F.col("rating").cast("double").isin(HALF_STAR_SCALE)
    bad_time = F.col("rated_at").isNull() | ~F.col("rated_at").rlike(r"^[0-9]+\z")
    # Few ratings are copies, so they are dealt out once, before any grouping, to as many tasks as they need.
    tasks = max(int(ratings.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-ratings.count() // GROUPED_ROWS))
    dealt = ratings.repartition(tasks, "user_id", "movie_id")
    copies = dealt.groupBy("user_id", "movie_id", "rating", "rated_at").agg(F.count(F.lit(1)).alias("_copies"))
    flagged = copies.select(
        "user_id", "movie_id", "rating", "_copies",
        F.when(F.col("rating").isNotNull() & ~on_scale, F.col("_copies")).otherwise(0).alias("_off"),
        F.when(bad_time, F.col("_copies")).otherwise(0).alias("_bad_time"),
    )
    pairs = flagged.groupBy("user_id", "movie_id").agg(
        F.sum("_copies").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct_rows"),
        F.sum(F.when(F.col("rating").isNull(), F.col("_copies")).otherwise(0)).alias("_null_rating"),
        F.sum("_off").alias("_off"),
        F.sum("_bad_time").alias("_bad_time"),
        # Unlike a distinct count, this needs no row for each rating of a pair.
        (F.min("rating") < F.max("rating")).alias("_differ"),
    )
    has_movie = F.col("movie_id").isNotNull()
    # One row per movie before the catalog lookup, so a hot movie is a single row there.
    movies = pairs.groupBy("movie_id").agg(
        F.sum("_rows").alias("_rows"), F.sum("_distinct_rows").alias("_distinct_rows"),
        F.sum("_null_rating").alias("_null_rating"), F.sum("_off").alias("_off"),
        F.sum("_bad_time").alias("_bad_time"),
        F.count(F.when(has_movie & F.col("_differ"), True)).alias("_rerated"),
    )
    known = catalog_ids(catalog).withColumn("_known", F.lit(True))
    movies = movies.join(known, "movie_id", "left")
    return movies.agg(
        F.sum("_rows").cast("long").alias("total_rows"),
        F.coalesce(F.sum(F.when(~has_movie, F.col("_rows"))), F.lit(0)).cast("long").alias("null_movie_rows"),
        F.coalesce(F.sum("_null_rating"), F.lit(0)).cast("long").alias("null_rating_rows"),
        F.coalesce(F.sum(F.when(has_movie & F.col("_known").isNull(), F.col("_rows"))), F.lit(0))
        .cast("long").alias("orphan_rows"),
        F.coalesce(F.sum("_off"), F.lit(0)).cast("long").alias("off_scale_rows"),
        F.coalesce(F.sum("_bad_time"), F.lit(0)).cast("long").alias("bad_time_rows"),
        (F.sum("_rows") - F.sum("_distinct_rows")).cast("long").alias("repeated_rows"),
        F.coalesce(F.sum("_rerated"), F.lit(0)).cast("long").alias("rerated_pairs"),
    )


RATING_QUALITY_DDL = ("total_rows BIGINT, null_movie_rows BIGINT, null_rating_rows BIGINT, orphan_rows BIGINT, "
                      "off_scale_rows BIGINT, bad_time_rows BIGINT, repeated_rows BIGINT, rerated_pairs BIGINT")


def rating_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation summary of the landed ratings, stored as a table of the landing database.

    The landing database is the one :func:`reelrank.plans.stored.load_landing_tables`
    fills from the same source folder, so the report sits next to the load it describes.
    """
    report = rating_quality(tables.user_ratings(spark, tables_dir), tables.movie_catalog(spark, tables_dir))
    database = store.ensure_database(spark, store.store_for(tables_dir, store.LANDING_DATABASE))
    store.recreate_table(spark, database, "rating_quality_report", RATING_QUALITY_DDL)
    return store.overwrite_table(report, database, "rating_quality_report")



def catalog_quality(catalog: DataFrame) -> DataFrame:
    """One-row validation summary of a landed catalog."""
    trimmed = F.trim(F.col("title_year"))
    no_year = F.coalesce(~trimmed.rlike(TRAILING_YEAR), F.lit(True))
    untagged = is_untagged("genres")
    g = F.col("genres")
    empty_token = g.isNotNull() & (g.startswith("|") | g.endswith("|") | g.contains("||"))
    has_token = F.coalesce(F.exists(F.split(g, r"\|"), lambda t: t != ""), F.lit(False))
    copies = catalog.groupBy("movie_id", "title_year", "genres").agg(F.count(F.lit(1)).alias("_copies"))
    per_row = copies.select(
        "movie_id", "_copies",
        F.when(no_year, F.col("_copies")).otherwise(0).alias("_no_year"),
        F.when(untagged, F.col("_copies")).otherwise(0).alias("_untagged"),
        F.when(empty_token, F.col("_copies")).otherwise(0).alias("_empty"),
        (~no_year & ~untagged & has_token).alias("_clean"),
    )
    return per_row.agg(
        F.sum("_copies").cast("long").alias("total_rows"),
        F.countDistinct("movie_id").cast("long").alias("distinct_movie_ids"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        F.sum("_no_year").cast("long").alias("no_year_rows"),
        F.sum("_untagged").cast("long").alias("untagged_rows"),
        F.sum("_empty").cast("long").alias("empty_token_rows"),
        F.countDistinct(F.when(F.col("_clean"), F.col("movie_id"))).cast("long").alias("clean_movie_ids"),
    )


def catalog_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation summary of the landed catalog."""
    return catalog_quality(tables.movie_catalog(spark, tables_dir))


def top_rated_first_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best-rated ten per genre when the year is the first four-digit year anywhere in the field."""
    movies, ratings = tables.movie_catalog(spark, tables_dir), tables.user_ratings(spark, tables_dir)
    return best_rated.project_best_rated(
        best_rated.best_rated(movies, ratings, Search(n=best_rated.TOP_N), year_rule="first"))


def newest_any_digits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest ten per genre when a trailing parenthesized year may have any number of digits."""
    ranked = best_rated.newest(tables.movie_catalog(spark, tables_dir), Search(n=best_rated.TOP_N),
                               year_rule="any_digits")
    return best_rated.project_newest(ranked)


# ---------------------------------------------------------------------------
# Result SQL (DuckDB dialect) over views named after the stored tables.


CLEAN_MOVIES_SQL = "WITH " + CLEAN_ROWS_SQL + " SELECT movie_id, title, year, genre FROM clean"

CLEAN_MOVIES_FIRST_YEAR_SQL = r"""
SELECT movie_id, title, year, genre FROM (
  SELECT movie_id,
         regexp_extract(trim(title_year), '^(.*[^ ]) *\([0-9]{4}\)', 1) AS title,
         CAST(regexp_extract(trim(title_year), '\(([0-9]{4})\)', 1) AS INTEGER) AS year,
         unnest(string_split(genres, '|')) AS genre
  FROM movie_catalog
  WHERE regexp_matches(trim(title_year), '\(([0-9]{4})\)')
    AND genres IS NOT NULL AND NOT (starts_with(genres, '(') AND ends_with(genres, ')'))
) WHERE genre <> '' AND title <> ''
"""

CLEAN_MOVIES_ANY_DIGITS_SQL = r"""
SELECT movie_id, title, year, genre FROM (
  SELECT movie_id,
         regexp_extract(trim(title_year), '^(.*[^ ]) *\(([0-9]+)\)$', 1) AS title,
         TRY_CAST(regexp_extract(trim(title_year), '^(.*[^ ]) *\(([0-9]+)\)$', 2) AS INTEGER) AS year,
         unnest(string_split(genres, '|')) AS genre
  FROM movie_catalog
  WHERE regexp_matches(trim(title_year), '^(.*[^ ]) *\(([0-9]+)\)$')
    AND genres IS NOT NULL AND NOT (starts_with(genres, '(') AND ends_with(genres, ')'))
) WHERE genre <> '' AND year IS NOT NULL
"""

CLEAN_MOVIES_REMOVE_YEAR_SQL = r"""
WITH y AS (
  SELECT movie_id, title_year, genres,
         TRY_CAST(regexp_extract(regexp_replace(title_year, '^\s+|\s+$', '', 'g'), '\(([0-9]+)\)$', 1)
                  AS INTEGER) AS year
  FROM movie_catalog
  WHERE genres IS NOT NULL AND genres <> '(no genres listed)'
)
SELECT movie_id, title, year, genre FROM (
  SELECT movie_id, year,
         regexp_replace(replace(title_year, ' (' || CAST(year AS VARCHAR) || ')', ''), '\s+$', '') AS title,
         unnest(string_split(genres, '|')) AS genre
  FROM y WHERE year IS NOT NULL
) WHERE genre <> '' AND title <> ''
"""

SPLIT_GENRES_RECURSIVE_SQL = CLEAN_MOVIES_SQL

MOVIE_MEAN_RATINGS_SQL = "WITH " + MEANS_SQL + " SELECT movie_id, rating FROM means"

RATING_SUM_COUNTS_SQL = """
SELECT movie_id, CAST(sum(rating) AS DECIMAL(38,2)) AS rating_sum, count(rating) AS rating_count
FROM user_ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY movie_id
"""

ORPHAN_RATINGS_SQL = """
SELECT movie_id, count(*) AS ratings, count(DISTINCT user_id) AS users
FROM user_ratings
WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movie_catalog WHERE movie_id IS NOT NULL)
GROUP BY movie_id
"""

UNRATED_MOVIES_SQL = "WITH " + CLEAN_ROWS_SQL + """
SELECT DISTINCT movie_id, title, year FROM clean
WHERE movie_id NOT IN (SELECT movie_id FROM user_ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL)
"""

MOST_RATED_MOVIES_SQL = """
WITH counts AS (
  SELECT movie_id, count(rating) AS ratings FROM user_ratings WHERE movie_id IS NOT NULL GROUP BY movie_id
), top AS (
  SELECT movie_id, ratings, CAST(row_number() OVER (ORDER BY ratings DESC, movie_id) AS INTEGER) AS rank
  FROM counts QUALIFY rank <= 20
)
SELECT rank, movie_id, ratings, (SELECT min(title_year) FROM movie_catalog c WHERE c.movie_id = top.movie_id)
       AS title_year
FROM top ORDER BY rank
"""

GENRE_MOVIE_COUNTS_SQL = "WITH " + CLEAN_ROWS_SQL + """
SELECT genre, count(DISTINCT movie_id) AS movies,
       count(DISTINCT CASE WHEN movie_id IN (SELECT movie_id FROM user_ratings
                                             WHERE movie_id IS NOT NULL AND rating IS NOT NULL)
                           THEN movie_id END) AS rated_movies
FROM clean GROUP BY genre
"""

GENRE_RATING_SUMMARY_SQL = "WITH " + CLEAN_ROWS_SQL + "," + MEANS_SQL + """,
counts AS (SELECT movie_id, count(rating) AS n FROM user_ratings
           WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY movie_id)
SELECT genre, count(*) AS rated_movies, sum(n) AS ratings, avg(rating) AS mean_of_means
FROM (SELECT DISTINCT genre, movie_id FROM clean) JOIN means USING (movie_id) JOIN counts USING (movie_id)
GROUP BY genre
"""

RATING_QUALITY_REPORT_SQL = r"""
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE movie_id IS NULL) AS null_movie_rows,
       count(*) FILTER (WHERE rating IS NULL) AS null_rating_rows,
       count(*) FILTER (WHERE movie_id IS NOT NULL AND movie_id NOT IN
                        (SELECT movie_id FROM movie_catalog WHERE movie_id IS NOT NULL)) AS orphan_rows,
       count(*) FILTER (WHERE rating IS NOT NULL AND CAST(rating AS DOUBLE) NOT IN
                        (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)) AS off_scale_rows,
       count(*) FILTER (WHERE rated_at IS NULL OR NOT regexp_matches(rated_at, '^[0-9]+$')) AS bad_time_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_ratings)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT user_id, movie_id FROM user_ratings
                              WHERE movie_id IS NOT NULL AND rating IS NOT NULL
                              GROUP BY user_id, movie_id HAVING count(DISTINCT rating) >= 2)) AS rerated_pairs
FROM user_ratings
"""

CATALOG_QUALITY_REPORT_SQL = r"""
SELECT count(*) AS total_rows,
       count(DISTINCT movie_id) AS distinct_movie_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM movie_catalog)) AS repeated_rows,
       count(*) FILTER (WHERE title_year IS NULL
                        OR NOT regexp_matches(trim(title_year), '^(.*[^ ]) *\(([0-9]{4})\)$')) AS no_year_rows,
       count(*) FILTER (WHERE genres IS NULL OR (starts_with(genres, '(') AND ends_with(genres, ')')))
         AS untagged_rows,
       count(*) FILTER (WHERE genres IS NOT NULL AND (starts_with(genres, '|') OR ends_with(genres, '|')
                                                      OR contains(genres, '||'))) AS empty_token_rows,
       count(DISTINCT movie_id) FILTER (
         WHERE regexp_matches(trim(title_year), '^(.*[^ ]) *\(([0-9]{4})\)$')
           AND genres IS NOT NULL AND NOT (starts_with(genres, '(') AND ends_with(genres, ')'))
           AND len(list_filter(string_split(genres, '|'), lambda t: t <> '')) > 0) AS clean_movie_ids
FROM movie_catalog
"""

TOP_RATED_FIRST_YEAR_SQL = "WITH clean AS (" + CLEAN_MOVIES_FIRST_YEAR_SQL + ")," + MEANS_SQL + """
SELECT genre, title, year, rating FROM clean JOIN means USING (movie_id)
QUALIFY row_number() OVER (PARTITION BY genre ORDER BY rating DESC, year DESC, title, movie_id) <= 10
"""

NEWEST_ANY_DIGITS_SQL = "WITH clean AS (" + CLEAN_MOVIES_ANY_DIGITS_SQL + """)
SELECT genre, title, year FROM clean
QUALIFY row_number() OVER (PARTITION BY genre ORDER BY year DESC, title, movie_id) <= 10
"""
