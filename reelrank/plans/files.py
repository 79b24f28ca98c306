"""File-to-file jobs over plain delimited files: raw CSV in, ``;``-separated result lines out.

Input files are read as text lines and typed by :mod:`reelrank.sources.lines`, so
headers, blank lines, wrong field counts, unterminated quotes and non-numeric
ratings are skipped rather than padded or guessed.  Results are written to
``out_path``, which must not exist yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators.search import Search
from reelrank.plans.best_rated import (
    BEST_RATED_COLUMNS,
    NEWEST_COLUMNS,
    RESULT_ORDER,
    TOP_N,
    best_rated,
    newest,
    project_best_rated,
    project_newest,
)
from reelrank.session import reliable_checkpoint
from reelrank.sources.files import scan_text, write_single_file, write_sorted_lines
from reelrank.sources.lines import movie_records, rating_records


def movies_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """``movie_id, title_year, genres`` of the good lines of catalog CSV files."""
    return movie_records(scan_text(spark, path), [])


def ratings_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """``user_id, movie_id, rating, rated_at`` of the good lines of rating CSV files."""
    return rating_records(scan_text(spark, path), [])


def top_rated_csv(spark: SparkSession, movies_path: str, ratings_path: str, out_path: str,
                  search: Search = Search(n=TOP_N)) -> DataFrame:
    """Best-rated per genre from CSV files, written sorted by genre then rank: one file, or part files without N."""
    ranked = reliable_checkpoint(best_rated(movies_from_csv(spark, movies_path),
                                            ratings_from_csv(spark, ratings_path), search))
    write = write_sorted_lines if search.n is None else write_single_file
    write(ranked, out_path, BEST_RATED_COLUMNS, RESULT_ORDER)
    return project_best_rated(ranked)


def newest_csv(spark: SparkSession, movies_path: str, out_path: str, search: Search = Search(n=TOP_N)) -> DataFrame:
    """Newest per genre from a catalog CSV file, written sorted by genre then rank: one file, or part files without N."""
    ranked = reliable_checkpoint(newest(movies_from_csv(spark, movies_path), search))
    write = write_sorted_lines if search.n is None else write_single_file
    write(ranked, out_path, NEWEST_COLUMNS, RESULT_ORDER)
    return project_newest(ranked)
