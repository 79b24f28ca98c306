"""Best-rated and newest N movies per genre.

Plan shape of the best-rated query (``explain`` shows it): the ratings scan reads only
``movie_id`` and ``rating`` and is aggregated partially before its shuffle; the catalog
is parsed, filtered and exploded in one codegen stage with the search predicates
applied before the join; the join is broadcast or sort-merge as sizes decide; the
top N is cut by ``WindowGroupLimit`` before and after the genre shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.cleaning import clean_movies
from reelrank.operators.ranking import (
    BEST_RATED_ORDER,
    NEWEST_ORDER,
    preview,
    rank_within_groups,
    sort_by_group_order,
    top_n_per_group,
    collect_ranked_lists,
)
from reelrank.operators.ratings import join_means, movie_means
from reelrank.operators.search import Search, apply_search
from reelrank.schemas import BEST_RATED, NEWEST
from reelrank.session import new_run_dir, reliable_checkpoint
from reelrank.sources import tables
from reelrank.sources.files import deliver_single_file, write_sorted_lines
from reelrank.sources.results import replace_single_file

BEST_RATED_COLUMNS = ["genre", "title", "year", "rating"]
NEWEST_COLUMNS = ["genre", "title", "year"]
TOP_N = 10

# Rank orders used by the variants below.
UNROUNDED_ORDER = (("exact_rating", "desc"), ("year", "desc"), ("title", "asc"), ("movie_id", "asc"))
RESULT_ORDER = (("genre", "asc"), ("rank", "asc"))


def accent_insensitive_order():
    """rating desc, year desc, title by root collation at primary strength, then code points."""
    return (
        ("rating", "desc"),
        ("year", "desc"),
        F.collate(F.col("title"), "UNICODE_CI_AI").asc(),
        ("title", "asc"),
        ("movie_id", "asc"),
    )


def rated_rows(raw_movies: DataFrame, raw_ratings: DataFrame, search: Search | None = None,
               year_rule: str = "trailing", drop_zero: bool = False, keep_exact: bool = False) -> DataFrame:
    """Clean movie-genre rows that pass the search, with their mean rating."""
    movies = clean_movies(raw_movies, year_rule)
    if search is not None:
        movies = apply_search(movies, search)
    means = movie_means(raw_ratings, keep_exact=keep_exact)
    if drop_zero:
        means = means.where(F.col("rating") != 0)
    return join_means(movies, means)


def best_rated(raw_movies: DataFrame, raw_ratings: DataFrame, search: Search = Search(n=TOP_N),
               order=BEST_RATED_ORDER, drop_zero: bool = False, year_rule: str = "trailing") -> DataFrame:
    """``genre, title, year, rating, rank, movie_id``: up to ``search.n`` rows per genre."""
    keep_exact = any(isinstance(o, tuple) and o[0] == "exact_rating" for o in order)
    rows = rated_rows(raw_movies, raw_ratings, search, year_rule, drop_zero, keep_exact)
    return top_n_per_group(rows, ["genre"], order, search.n)


def project_best_rated(ranked: DataFrame) -> DataFrame:
    """Result columns in result order (genre, then rank)."""
    return ranked.orderBy("genre", "rank").select(*BEST_RATED_COLUMNS)


def newest(raw_movies: DataFrame, search: Search = Search(n=TOP_N), year_rule: str = "trailing") -> DataFrame:
    """``genre, title, year, rank, movie_id``: the newest ``search.n`` rows per genre, rated or not."""
    movies = apply_search(clean_movies(raw_movies, year_rule), search)
    return top_n_per_group(movies, ["genre"], NEWEST_ORDER, search.n)


def project_newest(ranked: DataFrame) -> DataFrame:
    return ranked.orderBy("genre", "rank").select(*NEWEST_COLUMNS)


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.movie_catalog(spark, tables_dir), tables.user_ratings(spark, tables_dir)


def _best_rated_job(spark: SparkSession, tables_dir: str, search: Search, **options) -> DataFrame:
    movies, ratings = _inputs(spark, tables_dir)
    return project_best_rated(best_rated(movies, ratings, search, **options))


def deliver_top_rated(spark: SparkSession, tables_dir: str, search: Search = Search(n=TOP_N),
                      out_dir: str | None = None) -> tuple[DataFrame, str]:
    """Run a bounded best-rated search and write it as one ``;``-separated file.

    Without ``out_dir``, a folder that must not exist yet, the file replaces the one of the last
    run over the same tables, at a path that stays the same.  The delivered file is read back as
    the result, so the query runs once.
    """
    ranked = best_rated(*_inputs(spark, tables_dir), search)
    if out_dir is None:
        return replace_single_file(ranked, tables_dir, "top_rated_by_genre", BEST_RATED_COLUMNS, RESULT_ORDER, BEST_RATED)
    return deliver_single_file(ranked, out_dir, BEST_RATED_COLUMNS, RESULT_ORDER, BEST_RATED), out_dir


def top_rated_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: the ten best-rated movies of each genre, written as a ``;``-separated file."""
    result, _ = deliver_top_rated(spark, tables_dir, Search(n=TOP_N))
    return result


def top_rated_by_genre_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rated clean movie under each of its genres, best first, written as sorted parts.

    No per-genre numbering is needed: one range-partitioned sort orders the output,
    so even the largest genre is spread over many tasks.
    """
    movies, ratings = _inputs(spark, tables_dir)
    rows = reliable_checkpoint(rated_rows(movies, ratings))
    order = (("genre", "asc"),) + BEST_RATED_ORDER
    write_sorted_lines(rows, new_run_dir(spark, "top_rated_by_genre_all"), BEST_RATED_COLUMNS, order)
    return sort_by_group_order(rows, ["genre"], BEST_RATED_ORDER).select(*BEST_RATED_COLUMNS)


def top_rated_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles matching ``Love``, released 2000 or later, ten per genre."""
    return _best_rated_job(spark, tables_dir, Search(pattern="Love", year_from=2000, n=TOP_N))


def top_rated_genre_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genres ``adventure|crime`` matched as whole names ignoring case."""
    return _best_rated_job(spark, tables_dir, Search(genres="adventure|crime", n=TOP_N))


def top_rated_genres_exact_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genres ``adventure`` and ``crime`` compared case-sensitively."""
    return _best_rated_job(spark, tables_dir,
                           Search(genres=("adventure", "crime"), genre_match="exact", n=TOP_N))


def top_rated_genre_substring_ci(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genres occurring inside the text ``Musical``, ignoring case."""
    return _best_rated_job(spark, tables_dir, Search(genres="Musical", genre_match="substring_ci", n=TOP_N))


def top_rated_genre_substring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genres occurring, case-sensitively, inside the text ``Sci-Fi|Music``."""
    return _best_rated_job(spark, tables_dir, Search(genres="Sci-Fi|Music", genre_match="substring", n=TOP_N))


def top_rated_title_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles containing the plain text ``love``, ignoring case."""
    return _best_rated_job(spark, tables_dir, Search(pattern="love", title_match="literal_ci", n=TOP_N))


def top_rated_year_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies released 1990 to 2000 inclusive."""
    return _best_rated_job(spark, tables_dir, Search(year_from=1990, year_to=2000, n=TOP_N))


def top_rated_nonzero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best-rated ten per genre, leaving out movies whose mean is exactly zero."""
    return _best_rated_job(spark, tables_dir, Search(n=TOP_N), drop_zero=True)


def top_rated_unrounded_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked by the exact mean, shown rounded to four places."""
    return _best_rated_job(spark, tables_dir, Search(n=TOP_N), order=UNROUNDED_ORDER)


def top_rated_accent_insensitive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal rating and year ordered by title ignoring case and accents."""
    return _best_rated_job(spark, tables_dir, Search(n=TOP_N), order=accent_insensitive_order())


def top_rated_by_genre_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best three of each genre in each release decade."""
    movies, ratings = _inputs(spark, tables_dir)
    rows = rated_rows(movies, ratings).withColumn("decade", (F.floor(F.col("year") / 10) * 10).cast("int"))
    ranked = top_n_per_group(rows, ["genre", "decade"], BEST_RATED_ORDER, 3)
    return ranked.orderBy("genre", "decade", "rank").select(
        "genre", "decade", F.col("rank").cast("int"), "title", "year", "rating")


def rank_all_in_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rated movie numbered within its genre by the best-rated order."""
    movies, ratings = _inputs(spark, tables_dir)
    ranked = rank_within_groups(rated_rows(movies, ratings), ["genre"], BEST_RATED_ORDER)
    return ranked.select("genre", F.col("rank").cast("int"), "movie_id", "title", "year", "rating")


def genre_top_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each genre's ten best-rated movies as one ordered list."""
    movies, ratings = _inputs(spark, tables_dir)
    ranked = best_rated(movies, ratings, Search(n=TOP_N)).withColumn("rank", F.col("rank").cast("int"))
    return collect_ranked_lists(ranked, ["genre"], "rank", ["title", "year", "rating"])


def preview_top_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First nine rows of the whole ordered best-rated result."""
    movies, ratings = _inputs(spark, tables_dir)
    order = (("genre", "asc"),) + BEST_RATED_ORDER
    return preview(rated_rows(movies, ratings), order, 9).select(*BEST_RATED_COLUMNS)


def count_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of clean movie-genre rows whose movie has a mean, before any limit."""
    movies, ratings = _inputs(spark, tables_dir)
    return rated_rows(movies, ratings).agg(F.count(F.lit(1)).alias("matches"))


def newest_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest ten movies of each genre from the catalog alone, written as ``;`` lines."""
    ranked = newest(tables.movie_catalog(spark, tables_dir), Search(n=TOP_N))
    return deliver_single_file(ranked, new_run_dir(spark, "newest_by_genre"), NEWEST_COLUMNS, RESULT_ORDER, NEWEST)


def newest_by_genre_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest twenty per genre whose title matches ``Term``, released 1800 to 2000."""
    search = Search(pattern="Term", year_from=1800, year_to=2000, n=20)
    return project_newest(newest(tables.movie_catalog(spark, tables_dir), search))




# ---------------------------------------------------------------------------
# Result SQL (DuckDB dialect) stating what the queries above return, over views
# named after the stored tables.  Tests run it next to the Spark jobs.

CLEAN_ROWS_SQL = r"""
clean AS (
  SELECT movie_id, title, year, genre FROM (
    SELECT movie_id,
           regexp_extract(trim(title_year), '^(.*[^ ]) *\(([0-9]{4})\)$', 1) AS title,
           CAST(regexp_extract(trim(title_year), '^(.*[^ ]) *\(([0-9]{4})\)$', 2) AS INTEGER) AS year,
           unnest(string_split(genres, '|')) AS genre
    FROM movie_catalog
    WHERE regexp_matches(trim(title_year), '^(.*[^ ]) *\(([0-9]{4})\)$')
      AND genres IS NOT NULL
      AND NOT (starts_with(genres, '(') AND ends_with(genres, ')'))
  ) WHERE genre <> ''
)"""

# Half up to four places in integer arithmetic (exact for ratings with two decimals).
MEANS_SQL = r"""
means AS (
  SELECT movie_id,
         CAST((CAST(sum(rating) * 20000 AS BIGINT) + count(rating)) // (2 * count(rating)) AS DOUBLE)
           / 10000 AS rating,
         CAST(sum(rating) * 100 AS HUGEINT) * CAST('100000000000000000000' AS HUGEINT)
           // count(rating) AS exact_key
  FROM user_ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY movie_id
)"""

RATED_SQL = "WITH " + CLEAN_ROWS_SQL + "," + MEANS_SQL + r""",
rated AS (SELECT c.movie_id, c.title, c.year, c.genre, m.rating, m.exact_key
          FROM clean c JOIN means m USING (movie_id))
"""

BEST_ORDER_SQL = "rating DESC, year DESC, title, movie_id"


def best_rated_sql(where: str = "TRUE", n: int | None = 10, order: str = BEST_ORDER_SQL) -> str:
    """Result SQL of a best-rated search with the given row predicate and N."""
    limit = "" if n is None else f"QUALIFY row_number() OVER (PARTITION BY genre ORDER BY {order}) <= {n}"
    return RATED_SQL + f"SELECT genre, title, year, rating FROM rated WHERE {where} {limit}"


TOP_RATED_BY_GENRE_SQL = best_rated_sql()
TOP_RATED_BY_GENRE_ALL_SQL = best_rated_sql(n=None)
TOP_RATED_SEARCH_SQL = best_rated_sql("regexp_matches(title, 'Love') AND year >= 2000")
TOP_RATED_GENRE_LIST_SQL = best_rated_sql("lower(genre) IN ('adventure', 'crime')")
TOP_RATED_GENRES_EXACT_CASE_SQL = best_rated_sql("genre IN ('adventure', 'crime')")
TOP_RATED_GENRE_SUBSTRING_CI_SQL = best_rated_sql("contains('musical', lower(genre))")
TOP_RATED_GENRE_SUBSTRING_SQL = best_rated_sql("contains('Sci-Fi|Music', genre)")
TOP_RATED_TITLE_LITERAL_SQL = best_rated_sql("contains(lower(title), 'love')")
TOP_RATED_YEAR_RANGE_SQL = best_rated_sql("year BETWEEN 1990 AND 2000")
TOP_RATED_NONZERO_SQL = best_rated_sql("rating <> 0")
TOP_RATED_UNROUNDED_ORDER_SQL = best_rated_sql(order="exact_key DESC, year DESC, title, movie_id")

TOP_RATED_BY_GENRE_DECADE_SQL = RATED_SQL + """
SELECT genre, CAST(floor(year / 10) * 10 AS INTEGER) AS decade,
       CAST(row_number() OVER (PARTITION BY genre, floor(year / 10)
                               ORDER BY rating DESC, year DESC, title, movie_id) AS INTEGER) AS rank,
       title, year, rating
FROM rated QUALIFY rank <= 3
"""

RANK_ALL_IN_GENRE_SQL = RATED_SQL + """
SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY rating DESC, year DESC, title, movie_id)
                   AS INTEGER) AS rank,
       movie_id, title, year, rating
FROM rated
"""

PREVIEW_TOP_ROWS_SQL = RATED_SQL + """
SELECT genre, title, year, rating FROM rated
ORDER BY genre, rating DESC, year DESC, title, movie_id LIMIT 9
"""

COUNT_MATCHES_SQL = RATED_SQL + "SELECT count(*) AS matches FROM rated"



def newest_sql(where: str, n: int) -> str:
    """Result SQL of a newest-per-genre search."""
    return "WITH " + CLEAN_ROWS_SQL + f"""
SELECT genre, title, year FROM clean WHERE {where}
QUALIFY row_number() OVER (PARTITION BY genre ORDER BY year DESC, title, movie_id) <= {n}
"""


NEWEST_BY_GENRE_SQL = newest_sql("TRUE", 10)
NEWEST_BY_GENRE_SEARCH_SQL = newest_sql("regexp_matches(title, 'Term') AND year BETWEEN 1800 AND 2000", 20)

GENRE_TOP_LISTS_SQL = RATED_SQL + """
SELECT genre, list({'rank': rank, 'title': title, 'year': year, 'rating': rating} ORDER BY rank) AS movies
FROM (SELECT genre, title, year, rating,
             CAST(row_number() OVER (PARTITION BY genre ORDER BY rating DESC, year DESC, title, movie_id)
                  AS INTEGER) AS rank
      FROM rated QUALIFY rank <= 10)
GROUP BY genre
"""
