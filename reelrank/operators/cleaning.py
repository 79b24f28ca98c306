"""Raw catalog rows to one row per movie and genre."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.titles import NO_GENRES, genre_tokens, is_untagged, title_and_year


def drop_untagged(df: DataFrame, col: str = "genres") -> DataFrame:
    """Remove rows whose genre list is null or wholly in parentheses (the no-genre marker)."""
    return df.where(~is_untagged(col))


def explode_genres(df: DataFrame, col: str = "genres", out: str = "genre") -> DataFrame:
    """One row per non-empty ``|`` token of ``col``; case and repeated tokens are kept."""
    rest = [c for c in df.columns if c != col]
    return df.select(*rest, F.explode(genre_tokens(col)).alias(out))


def clean_movies(raw_movies: DataFrame, year_rule: str = "trailing") -> DataFrame:
    """``movie_id, title, year, genre`` for every usable catalog row and genre token.

    Rows without a usable year or title, and untagged rows, drop out.  Repeated
    catalog rows each give their rows: the catalog has no key, so neither has this.
    """
    title, year = title_and_year("title_year", year_rule)
    if year_rule == "remove_year":
        tagged = raw_movies.where(F.col("genres").isNotNull() & (F.col("genres") != NO_GENRES))
    else:
        tagged = drop_untagged(raw_movies)
    parsed = (
        tagged
        .select("movie_id", title.alias("title"), year.alias("year"), "genres")
        .where(F.col("title").isNotNull() & F.col("year").isNotNull())
    )
    return explode_genres(parsed).select("movie_id", "title", "year", "genre")


def split_genres_recursive(raw_movies: DataFrame, view_name: str = "usable_movies") -> DataFrame:
    """Same rows as :func:`clean_movies`, peeling one genre per step of a recursive CTE.

    Recursion depth equals the longest genre list; the session's recursion row and
    level limits are lifted (a session setting, since the statement runs lazily),
    as a limit would silently cut lists.
    """
    spark = raw_movies.sparkSession
    title, year = title_and_year("title_year", "trailing")
    usable = (
        raw_movies.where(~is_untagged("genres"))
        .select("movie_id", title.alias("title"), year.alias("year"), "genres")
        .where(F.col("title").isNotNull() & F.col("year").isNotNull())
    )
    usable.createOrReplaceTempView(view_name)
    spark.conf.set("spark.sql.cteRecursionLevelLimit", "-1")
    spark.conf.set("spark.sql.cteRecursionRowLimit", "-1")
    return spark.sql(f"""
        WITH RECURSIVE peel (movie_id, title, year, genre, rest) AS (
          SELECT movie_id, title, year,
                 substring_index(genres, '|', 1),
                 CASE WHEN instr(genres, '|') > 0 THEN substr(genres, instr(genres, '|') + 1) END
          FROM {view_name}
          UNION ALL
          SELECT movie_id, title, year,
                 substring_index(rest, '|', 1),
                 CASE WHEN instr(rest, '|') > 0 THEN substr(rest, instr(rest, '|') + 1) END
          FROM peel WHERE rest IS NOT NULL
        )
        SELECT movie_id, title, year, genre FROM peel WHERE genre <> ''
    """)
