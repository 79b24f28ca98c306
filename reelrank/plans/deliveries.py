"""Jobs over delivered CSV files (the ``landed_lines`` table: file name, line number, text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.search import Search
from reelrank.plans.best_rated import (
    BEST_RATED_COLUMNS,
    RESULT_ORDER,
    TOP_N,
    TOP_RATED_BY_GENRE_SQL,
    best_rated,
)
from reelrank.schemas import BEST_RATED
from reelrank.session import new_run_dir, reliable_checkpoint
from reelrank.sources import lines as parse
from reelrank.sources import store, tables
from reelrank.sources.files import deliver_single_file
from reelrank.sources.store import store_for


def parse_movie_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed movie rows of the delivered catalog files; headers and bad lines dropped."""
    return parse.parse_movie_lines(tables.landed_lines(spark, tables_dir))


def parse_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rating rows of the delivered rating files; headers and bad lines dropped."""
    return parse.parse_rating_lines(tables.landed_lines(spark, tables_dir))


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set aside every delivered line that is not a header, blank or a good record.

    The bad lines go to a quarantine table; the good lines are still loaded, into
    the landed movie and rating line tables, in the same run.
    """
    lines = tables.landed_lines(spark, tables_dir)
    database = store.ensure_database(spark, store_for(tables_dir))
    store.ensure_table(spark, database, "quarantine", store.QUARANTINE_DDL)
    store.ensure_table(spark, database, "landed_movie_lines",
                       "file_name STRING, line_no BIGINT, movie_id BIGINT, title_year STRING, genres STRING")
    store.ensure_table(spark, database, "landed_rating_lines_all", store.LANDED_RATING_LINES_DDL)
    store.overwrite_table(parse.parse_movie_lines(lines), database, "landed_movie_lines")
    store.overwrite_table(parse.parse_rating_lines(lines), database, "landed_rating_lines_all")
    return store.overwrite_table(parse.quarantine_lines(lines), database, "quarantine")


def top_rated_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File-to-file job: delivered lines in, one ``;``-separated file of the top ten per genre out."""
    lines = tables.landed_lines(spark, tables_dir)
    movies = parse.parse_movie_lines(lines).select("movie_id", "title_year", "genres")
    ratings = parse.parse_rating_lines(lines).select("user_id", "movie_id", "rating", "rated_at")
    ranked = best_rated(movies, ratings, Search(n=TOP_N))
    return deliver_single_file(ranked, new_run_dir(spark, "top_rated_files"), BEST_RATED_COLUMNS, RESULT_ORDER,
                               BEST_RATED)


def latest_updates(parsed_movies: DataFrame) -> DataFrame:
    """One update per movie: the line of the greatest file name, then greatest line number."""
    latest = F.max_by(F.struct("title_year", "genres"), F.struct("file_name", "line_no"))
    return (parsed_movies.groupBy("movie_id").agg(latest.alias("_u"))
            .select("movie_id", "_u.title_year", "_u.genres"))


def merge_new_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert delivered catalog lines into the stored catalog, keyed by movie id.

    The stored catalog first gains the movies of ``movie_catalog`` that it lacks (one row per
    id) and keeps what earlier deliveries added; new ids are added and resent ids replaced
    whole, so applying the same files again changes nothing.  Lines that fail to parse are
    quarantined.
    """
    lines = tables.landed_lines(spark, tables_dir)
    database = store.ensure_database(spark, store_for(tables_dir))
    catalog = store.ensure_table(spark, database, "catalog", store.CATALOG_DDL)
    known = spark.table(catalog).select(F.col("movie_id").alias("_known"))
    missing = (tables.movie_catalog(spark, tables_dir).dropDuplicates(["movie_id"])
               .join(known, F.col("movie_id").eqNullSafe(F.col("_known")), "left_anti"))
    reliable_checkpoint(missing.select(*spark.table(catalog).columns)).write.insertInto(catalog)
    store.ensure_table(spark, database, "quarantine", store.QUARANTINE_DDL)
    store.overwrite_table(parse.quarantine_lines(lines), database, "quarantine")
    updates = reliable_checkpoint(latest_updates(parse.parse_movie_lines(lines)))
    return store.upsert_by_key(spark, database, "catalog", updates, "movie_id")


def incremental_file_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load delivered rating files into the landing table exactly once each.

    A ledger table records loaded files; a rerun (or a restart after a stop) skips
    them before anything is parsed.  Each file's good rows land all together in a table
    partition of their own, and so do its bad lines in ``bad_rating_lines``.
    """
    database = store.ensure_database(spark, store_for(tables_dir))
    store.ensure_table(spark, database, "landed_rating_lines", store.LANDED_RATING_LINES_DDL,
                       partitioned_by="file_name")
    store.ensure_table(spark, database, "loaded_rating_files", store.LOADED_FILES_DDL)
    store.ensure_table(spark, database, "bad_rating_lines", store.BAD_RATING_LINES_DDL, partitioned_by="file_name")
    loaded = spark.table(store.qualified(database, "loaded_rating_files")).select("file_name")
    lines = (tables.landed_lines(spark, tables_dir).where(F.col("file_name").startswith(parse.RATINGS_PREFIX))
             .join(loaded, "file_name", "left_anti"))
    store.replace_partitions(parse.quarantine_lines(lines), database, "bad_rating_lines")
    return store.load_files_once(spark, database, "landed_rating_lines", "loaded_rating_files",
                                 parse.parse_rating_lines(lines), lines.select("file_name")).select(
        "file_name", "line_no", "user_id", "movie_id", "rating", "rated_at")


# ---------------------------------------------------------------------------
# Result SQL (DuckDB dialect).  It splits lines with a tokenizer regex of the
# same field grammar: quoted fields with doubled quotes, or plain fields.

_NORMALIZED = r"""
normalized AS (
  SELECT file_name, line_no, line,
         regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS text
  FROM landed_lines
)"""

_FIELD_SQL = r'("(?:[^"]|"")*"|(?:[^",][^,]*)?)'


def _fields_sql(n: int) -> str:
    pattern = "^" + ",".join([_FIELD_SQL] * n) + "$"
    unq = ("CASE WHEN starts_with(f{i}, '\"') THEN replace(f{i}[2:-2], '\"\"', '\"') ELSE f{i} END")
    extract = ", ".join(f"regexp_extract(text, '{pattern}', {i + 1}) AS f{i}" for i in range(n))
    return pattern, extract, [unq.format(i=i) for i in range(n)]


_M_PATTERN, _M_EXTRACT, _M = _fields_sql(3)
_R_PATTERN, _R_EXTRACT, _R = _fields_sql(4)

PARSE_MOVIE_LINES_SQL = "WITH " + _NORMALIZED + f"""
SELECT file_name, line_no, TRY_CAST({_M[0]} AS BIGINT) AS movie_id, {_M[1]} AS title_year, {_M[2]} AS genres
FROM (SELECT file_name, line_no, {_M_EXTRACT} FROM normalized
      WHERE starts_with(file_name, 'inbox/catalog/') AND regexp_matches(text, '{_M_PATTERN}'))
WHERE regexp_matches({_M[0]}, '^-?[0-9]+$') AND TRY_CAST({_M[0]} AS BIGINT) IS NOT NULL
"""

_RATING_OK = ("regexp_matches({v}, '^[+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)$') "
              "AND TRY_CAST({v} AS DECIMAL(5,2)) = TRY_CAST({v} AS DECIMAL(38,18))")

PARSE_RATING_LINES_SQL = "WITH " + _NORMALIZED + f"""
SELECT file_name, line_no, TRY_CAST({_R[0]} AS BIGINT) AS user_id, TRY_CAST({_R[1]} AS BIGINT) AS movie_id,
       TRY_CAST({_R[2]} AS DECIMAL(5,2)) AS rating, {_R[3]} AS rated_at
FROM (SELECT file_name, line_no, {_R_EXTRACT} FROM normalized
      WHERE starts_with(file_name, 'inbox/ratings/') AND regexp_matches(text, '{_R_PATTERN}'))
WHERE regexp_matches({_R[0]}, '^-?[0-9]+$') AND TRY_CAST({_R[0]} AS BIGINT) IS NOT NULL
  AND regexp_matches({_R[1]}, '^-?[0-9]+$') AND TRY_CAST({_R[1]} AS BIGINT) IS NOT NULL
  AND {_RATING_OK.format(v=_R[2])}
"""

INCREMENTAL_FILE_LOAD_SQL = PARSE_RATING_LINES_SQL

QUARANTINE_BAD_LINES_SQL = "WITH " + _NORMALIZED + f"""
SELECT file_name, line_no, line FROM normalized n
WHERE NOT ((starts_with(file_name, 'inbox/catalog/') AND text = 'movieId,title,genres')
           OR (starts_with(file_name, 'inbox/ratings/') AND text = 'userId,movieId,rating,timestamp'))
  AND text <> ''
  AND NOT EXISTS (SELECT 1 FROM ({PARSE_MOVIE_LINES_SQL}) g
                  WHERE g.file_name = n.file_name AND g.line_no = n.line_no)
  AND NOT EXISTS (SELECT 1 FROM ({PARSE_RATING_LINES_SQL}) g
                  WHERE g.file_name = n.file_name AND g.line_no = n.line_no)
"""

TOP_RATED_FILES_SQL = f"""
WITH movie_catalog AS (SELECT movie_id, title_year, genres FROM ({PARSE_MOVIE_LINES_SQL})),
     user_ratings AS (SELECT user_id, movie_id, rating, rated_at FROM ({PARSE_RATING_LINES_SQL}))
SELECT * FROM ({TOP_RATED_BY_GENRE_SQL})
"""

MERGE_NEW_MOVIES_SQL = f"""
WITH updates AS (
  SELECT movie_id, arg_max(title_year, (file_name, line_no)) AS title_year,
         arg_max(genres, (file_name, line_no)) AS genres
  FROM ({PARSE_MOVIE_LINES_SQL}) GROUP BY movie_id
)
SELECT movie_id, title_year, genres FROM updates
UNION ALL
SELECT DISTINCT movie_id, title_year, genres FROM movie_catalog
WHERE movie_id NOT IN (SELECT movie_id FROM updates)
"""
