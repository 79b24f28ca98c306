"""Searches as data and as SQL: request batches, request checks, SQL views and a SQL routine.

* ``answer_search_requests`` / ``newest_for_search_requests`` answer a whole table of
  submitted searches in one batch (see :mod:`reelrank.operators.requests`).
* ``top_rated_sql_views`` registers the raw, clean, averaged and joined relations as
  views and runs one fixed statement whose search values are bound as named
  parameters, so quotes and backslashes in user text are data, never SQL.
* ``top_rated_sql_routine`` registers a SQL table function of the five search
  arguments; a null argument switches its filter off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators.cleaning import clean_movies
from reelrank.operators.ranking import BEST_RATED_ORDER, NEWEST_ORDER
from reelrank.operators.ratings import join_means, movie_means
from reelrank.operators.requests import rank_requests, request_matches, validate_requests
from reelrank.operators.search import Search
from reelrank.plans.best_rated import (
    BEST_RATED_COLUMNS,
    RATED_SQL,
    RESULT_ORDER,
    TOP_N,
    best_rated,
    best_rated_sql,
    CLEAN_ROWS_SQL,
)
from reelrank.session import new_run_dir, reliable_checkpoint
from reelrank.sources import tables
from reelrank.sources.files import result_lines

# One fixed statement over the registered views; every search value is a parameter.
SEARCH_STATEMENT = """
SELECT genre, title, year, rating FROM (
  SELECT genre, title, year, rating,
         row_number() OVER (PARTITION BY genre ORDER BY rating DESC, year DESC, title, movie_id) AS rank
  FROM rated_movies
  WHERE (:pattern IS NULL OR title RLIKE :pattern)
    AND (:year_from IS NULL OR year >= :year_from)
    AND (:year_to IS NULL OR year <= :year_to)
    AND (:genres IS NULL
         OR array_contains(transform(filter(split(:genres, '[|]'), t -> t <> ''), t -> lower(t)), lower(genre)))
)
WHERE :n IS NULL OR rank <= :n
ORDER BY genre, rank
"""

ROUTINE = """
CREATE OR REPLACE TEMPORARY FUNCTION search_movies(
  pattern STRING, genres STRING, year_from INT, year_to INT, n INT)
RETURNS TABLE (genre STRING, title STRING, year INT, rating DOUBLE)
RETURN
SELECT genre, title, year, rating FROM (
  SELECT genre, title, year, rating,
         row_number() OVER (PARTITION BY genre ORDER BY rating DESC, year DESC, title, movie_id) AS rank
  FROM rated_movies
  WHERE (search_movies.pattern IS NULL OR title RLIKE search_movies.pattern)
    AND (search_movies.year_from IS NULL OR year >= search_movies.year_from)
    AND (search_movies.year_to IS NULL OR year <= search_movies.year_to)
    AND (search_movies.genres IS NULL
         OR array_contains(transform(filter(split(search_movies.genres, '[|]'), t -> t <> ''), t -> lower(t)),
                           lower(genre)))
)
WHERE search_movies.n IS NULL OR rank <= search_movies.n
"""


def register_views(raw_movies: DataFrame, raw_ratings: DataFrame) -> None:
    """Name the raw, cleaned, averaged and joined relations for SQL."""
    raw_movies.createOrReplaceTempView("raw_movies")
    raw_ratings.createOrReplaceTempView("raw_ratings")
    movies = clean_movies(raw_movies)
    means = movie_means(raw_ratings)
    movies.createOrReplaceTempView("movies")
    means.createOrReplaceTempView("movie_ratings")
    join_means(movies, means).createOrReplaceTempView("rated_movies")


def search_sql(spark: SparkSession, search: Search) -> DataFrame:
    """Run the fixed search statement with the search values bound as parameters."""
    args = {"pattern": search.pattern, "genres": search.genre_text(), "year_from": search.year_from,
            "year_to": search.year_to, "n": search.n}
    return spark.sql(SEARCH_STATEMENT, args=args)


def register_routine(spark: SparkSession) -> None:
    """Create the ``search_movies`` table function over the registered views."""
    spark.sql(ROUTINE)


def top_rated_sql_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parameterized SQL search with a pattern holding a quote and backslashes."""
    register_views(tables.movie_catalog(spark, tables_dir), tables.user_ratings(spark, tables_dir))
    return search_sql(spark, Search(pattern=r"\'s\s[A-Z]", n=TOP_N))


def top_rated_sql_routine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``search_movies`` routine called with pattern, genres, year bounds and N."""
    register_views(tables.movie_catalog(spark, tables_dir), tables.user_ratings(spark, tables_dir))
    register_routine(spark)
    return spark.sql("SELECT * FROM search_movies(:pattern, :genres, :year_from, :year_to, :n)",
                     args={"pattern": "Love", "genres": "Drama|Comedy", "year_from": 1990,
                           "year_to": 2010, "n": 5})


def _rated(spark: SparkSession, tables_dir: str) -> DataFrame:
    movies = clean_movies(tables.movie_catalog(spark, tables_dir))
    return join_means(movies, movie_means(tables.user_ratings(spark, tables_dir)))


def answer_search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best-rated movies per genre for every submitted search, each under its own filters and N.

    The rated rows are stored once: requests with a small N and the others read them separately.
    """
    rows = reliable_checkpoint(_rated(spark, tables_dir))
    requests = tables.search_requests(spark, tables_dir)
    ranked = rank_requests(request_matches(rows, requests, BEST_RATED_ORDER))
    return ranked.select("request_id", "genre", "title", "year", "rating", "rank")


def newest_for_search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest movies per genre for every submitted search, rated or not."""
    rows = reliable_checkpoint(clean_movies(tables.movie_catalog(spark, tables_dir)))
    requests = tables.search_requests(spark, tables_dir)
    ranked = rank_requests(request_matches(rows, requests, NEWEST_ORDER))
    return ranked.select("request_id", "genre", "rank", "title", "year")


def search_request_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each submitted search cannot give rows, if it cannot."""
    genres = clean_movies(tables.movie_catalog(spark, tables_dir)).select("genre")
    return validate_requests(tables.search_requests(spark, tables_dir), genres)


def format_result_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best-rated result as ``;``-separated lines with one header, written as one text file."""
    movies, ratings = tables.movie_catalog(spark, tables_dir), tables.user_ratings(spark, tables_dir)
    ranked = reliable_checkpoint(best_rated(movies, ratings, Search(n=TOP_N)))
    lines = reliable_checkpoint(result_lines(ranked, BEST_RATED_COLUMNS, RESULT_ORDER))
    lines.repartition(1).sortWithinPartitions("line_no").select("line").write.text(
        new_run_dir(spark, "format_result_lines"))
    return lines


# ---------------------------------------------------------------------------
# Result SQL (DuckDB dialect) over views named after the stored tables.

TOP_RATED_SQL_VIEWS_SQL = best_rated_sql("regexp_matches(title, '\\''s\\s[A-Z]')")
TOP_RATED_SQL_ROUTINE_SQL = best_rated_sql(
    "regexp_matches(title, 'Love') AND year BETWEEN 1990 AND 2010 AND lower(genre) IN ('drama', 'comedy')", n=5)


def _requests_sql(rows: str, order: str, columns: str) -> str:
    return f"""
, req AS (SELECT * FROM search_requests WHERE n IS NULL OR n > 0),
matched AS (
  SELECT r.request_id, r.n, x.*
  FROM req r JOIN {rows} x
    ON (r.year_from IS NULL OR x.year >= r.year_from) AND (r.year_to IS NULL OR x.year <= r.year_to)
   AND (r.genres IS NULL OR list_contains(
          list_transform(list_filter(string_split(r.genres, '|'), lambda t: t <> ''), lambda t: lower(t)),
          lower(x.genre)))
   AND (r.pattern IS NULL OR coalesce(TRY(regexp_matches(x.title, r.pattern)), false))
)
SELECT {columns} FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY request_id, genre ORDER BY {order}) AS INTEGER) AS rank
  FROM matched)
WHERE n IS NULL OR rank <= n
"""


ANSWER_SEARCH_REQUESTS_SQL = RATED_SQL.rstrip() + _requests_sql(
    "rated", "rating DESC, year DESC, title, movie_id", "request_id, genre, title, year, rating, rank")
NEWEST_FOR_SEARCH_REQUESTS_SQL = "WITH " + CLEAN_ROWS_SQL + _requests_sql(
    "clean", "year DESC, title, movie_id", "request_id, genre, rank, title, year")

SEARCH_REQUEST_VALIDATION_SQL = "WITH " + CLEAN_ROWS_SQL + """,
known AS (SELECT DISTINCT lower(genre) AS token FROM clean),
hits AS (SELECT DISTINCT request_id FROM (
           SELECT request_id, unnest(string_split(genres, '|')) AS token FROM search_requests
           WHERE genres IS NOT NULL)
         WHERE token <> '' AND lower(token) IN (SELECT token FROM known)),
checked AS (
  SELECT request_id,
         CASE WHEN pattern IS NOT NULL AND TRY(regexp_matches('', pattern)) IS NULL THEN 'bad_pattern'
              WHEN n IS NOT NULL AND n <= 0 THEN 'bad_n'
              WHEN year_from IS NOT NULL AND year_to IS NOT NULL AND year_from > year_to THEN 'empty_years'
              WHEN genres IS NOT NULL AND request_id NOT IN (SELECT request_id FROM hits) THEN 'unknown_genre'
         END AS reason
  FROM search_requests)
SELECT request_id, reason IS NULL AS valid, reason FROM checked
"""


def _quoted_sql(col: str) -> str:
    return (f"CASE WHEN contains({col}, ';') OR contains({col}, ',') OR contains({col}, '\"') "
            f"THEN '\"' || replace({col}, '\"', '\"\"') || '\"' ELSE {col} END")


_RATING_TEXT_SQL = ("CASE WHEN ends_with(regexp_replace(CAST(CAST(rating AS DECIMAL(18,4)) AS VARCHAR), '0+$', ''), '.') "
                    "THEN regexp_replace(CAST(CAST(rating AS DECIMAL(18,4)) AS VARCHAR), '0+$', '') || '0' "
                    "ELSE regexp_replace(CAST(CAST(rating AS DECIMAL(18,4)) AS VARCHAR), '0+$', '') END")

FORMAT_RESULT_LINES_SQL = RATED_SQL + f"""
, top AS (SELECT *, row_number() OVER (PARTITION BY genre ORDER BY rating DESC, year DESC, title, movie_id) AS rank
          FROM rated QUALIFY rank <= 10)
SELECT 1 AS line_no, 'genre;title;year;rating' AS line
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY genre, rank) AS INTEGER),
       {_quoted_sql("genre")} || ';' || {_quoted_sql("title")} || ';' || CAST(year AS VARCHAR) || ';' || {_RATING_TEXT_SQL}
FROM top
"""
