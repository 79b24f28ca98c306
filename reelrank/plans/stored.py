"""Load once, query often: landing tables, stored clean tables, and searches over them.

``load_landing_tables`` lands the raw catalog and ratings unchanged;
``materialize_clean_tables`` stores the cleaned movie-genre rows (with a surrogate
key) and the per-movie means; ``top_rated_from_tables`` answers the best-rated search
from the stored clean tables only, so later searches skip parsing and averaging.
Every step replaces whole tables, so a rerun over the same inputs changes nothing.

The clean tables are laid out for the searches that follow: movie-genre rows are
partitioned by genre (a genre filter reads only its partitions) and both tables are
bucketed by movie id, so their join is a sort-merge join without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.cleaning import clean_movies
from reelrank.operators.ranking import BEST_RATED_ORDER, top_n_per_group
from reelrank.operators.ratings import join_means, movie_means
from reelrank.operators.search import Search, apply_search
from reelrank.plans.best_rated import (
    CLEAN_ROWS_SQL,
    MEANS_SQL,
    TOP_N,
    TOP_RATED_BY_GENRE_SQL,
    best_rated_sql,
    project_best_rated,
)
from reelrank.sources import store, tables
from reelrank.sources.store import store_for

LANDING = ("landing_movies", "landing_ratings")
CLEAN = ("clean_movies", "clean_ratings")
# Prefix of the database that holds a source folder's clean tables for later applications.
CLEAN_DATABASE = "reelrank_clean"


def with_row_id(df: DataFrame, name: str = "id") -> DataFrame:
    """Add a unique 64-bit surrogate key (unique, not consecutive or stable across runs)."""
    return df.select(F.monotonically_increasing_id().alias(name), *df.columns)


def create_tables(spark: SparkSession, database: str) -> None:
    """Create the database if absent; drop and recreate its landing and clean tables."""
    store.ensure_database(spark, database)
    store.recreate_table(spark, database, "landing_movies", store.LANDING_MOVIES_DDL)
    store.recreate_table(spark, database, "landing_ratings", store.LANDING_RATINGS_DDL)
    store.recreate_table(spark, database, "clean_movies", store.CLEAN_MOVIES_DDL,
                         partitioned_by="genre", bucketed_by="movie_id")
    store.recreate_table(spark, database, "clean_ratings", store.CLEAN_RATINGS_DDL, bucketed_by="movie_id")


def load_landing(spark: SparkSession, database: str, raw_movies: DataFrame, raw_ratings: DataFrame) -> DataFrame:
    """Replace both landing tables with every raw row, unchanged; return their row counts."""
    store.overwrite_table(raw_movies, database, "landing_movies")
    store.overwrite_table(raw_ratings, database, "landing_ratings")
    return store.row_counts(spark, database, list(LANDING))


def materialize_clean(spark: SparkSession, database: str) -> DataFrame:
    """Store clean movie-genre rows (with surrogate keys) and mean ratings from the landing tables."""
    landing_movies = spark.table(store.qualified(database, "landing_movies"))
    landing_ratings = spark.table(store.qualified(database, "landing_ratings"))
    store.overwrite_table(with_row_id(clean_movies(landing_movies)), database, "clean_movies", "movie_id")
    store.overwrite_table(movie_means(landing_ratings), database, "clean_ratings", "movie_id")
    return store.row_counts(spark, database, list(CLEAN))


def note_layout(spark: SparkSession, database: str, complete: bool) -> None:
    """Record that the clean tables are complete, and their number of buckets; or that they are being replaced."""
    store.ensure_table(spark, database, "clean_layout", "buckets INT")
    layout = spark.range(1 if complete else 0).select(F.lit(store.bucket_count(spark)).alias("buckets"))
    store.overwrite_table(layout, database, "clean_layout")


def attach_clean(spark: SparkSession, database: str) -> bool:
    """Name the clean tables that an earlier application stored; False if there are none, or not all of them.

    Only names are made, in this application's catalog; the stored files are not touched.
    """
    store.ensure_database(spark, database)
    layout = spark.table(store.ensure_table(spark, database, "clean_layout", "buckets INT")).first()
    if layout is None:
        return False
    store.ensure_table(spark, database, "clean_movies", store.CLEAN_MOVIES_DDL, "genre", "movie_id", layout["buckets"])
    store.ensure_table(spark, database, "clean_ratings", store.CLEAN_RATINGS_DDL, bucketed_by="movie_id", buckets=layout["buckets"])
    return True


def search_stored(spark: SparkSession, database: str, search: Search = Search(n=TOP_N)) -> DataFrame:
    """Best-rated search over the stored clean tables only."""
    movies = spark.table(store.qualified(database, "clean_movies")).drop("id")
    means = spark.table(store.qualified(database, "clean_ratings"))
    rows = join_means(apply_search(movies, search), means)
    return project_best_rated(top_n_per_group(rows, ["genre"], BEST_RATED_ORDER, search.n))


def load_landing_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the database and landing tables and bulk-load the raw tables into them."""
    database = store_for(tables_dir, store.LANDING_DATABASE)
    store.ensure_database(spark, database)
    store.recreate_table(spark, database, "landing_movies", store.LANDING_MOVIES_DDL)
    store.recreate_table(spark, database, "landing_ratings", store.LANDING_RATINGS_DDL)
    return load_landing(spark, database, tables.movie_catalog(spark, tables_dir),
                        tables.user_ratings(spark, tables_dir))


def materialize_clean_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store clean movie-genre rows and per-movie means once, replacing earlier contents."""
    database = store.ensure_database(spark, store_for(tables_dir, CLEAN_DATABASE))
    note_layout(spark, database, complete=False)
    create_tables(spark, database)
    load_landing(spark, database, tables.movie_catalog(spark, tables_dir), tables.user_ratings(spark, tables_dir))
    counts = materialize_clean(spark, database)
    note_layout(spark, database, complete=True)
    return counts


def search_stored_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles with ``love`` in them, released up to 2000, twenty per genre, from tables stored earlier.

    A new application finds the clean tables that an earlier one stored for the same inputs and
    reads nothing else.  Only if there are none are they stored first.
    """
    database = store_for(tables_dir, CLEAN_DATABASE)
    if not attach_clean(spark, database):
        materialize_clean_tables(spark, tables_dir)
    return search_stored(spark, database, Search(pattern="love", title_match="literal_ci", year_from=1800, year_to=2000, n=20))


def top_rated_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land, clean and store once, then answer the ten best-rated per genre from stored tables."""
    database = store_for(tables_dir, "reelrank_search")
    create_tables(spark, database)
    load_landing(spark, database, tables.movie_catalog(spark, tables_dir), tables.user_ratings(spark, tables_dir))
    materialize_clean(spark, database)
    return search_stored(spark, database, Search(n=TOP_N))


def assign_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean movie-genre rows written with a unique 64-bit surrogate key each."""
    database = store_for(tables_dir, "reelrank_keys")
    store.ensure_database(spark, database)
    store.recreate_table(spark, database, "clean_movies", store.CLEAN_MOVIES_DDL)
    keyed = with_row_id(clean_movies(tables.movie_catalog(spark, tables_dir)))
    return store.overwrite_table(keyed, database, "clean_movies")


# ---------------------------------------------------------------------------
# Result SQL (DuckDB dialect) over views named after the stored tables.

LOAD_LANDING_TABLES_SQL = """
SELECT 'landing_movies' AS table_name, count(*) AS row_count FROM movie_catalog
UNION ALL SELECT 'landing_ratings', count(*) FROM user_ratings
"""

MATERIALIZE_CLEAN_TABLES_SQL = "WITH " + CLEAN_ROWS_SQL + "," + MEANS_SQL + """
SELECT 'clean_movies' AS table_name, count(*) AS row_count FROM clean
UNION ALL SELECT 'clean_ratings', count(*) FROM means
"""

TOP_RATED_FROM_TABLES_SQL = TOP_RATED_BY_GENRE_SQL

SEARCH_STORED_TABLES_SQL = best_rated_sql("contains(lower(title), 'love') AND year BETWEEN 1800 AND 2000", 20)
