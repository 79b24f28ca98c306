"""Per-movie rating state and means, and the join that attaches them to catalog rows.

The aggregation is partial + final (map-side combine), so a movie holding a large
share of all ratings costs one partial row per input task, never a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.numbers import cents_to_decimal, exact_quotient, half_up_mean, rating_cents


def usable_ratings(ratings: DataFrame, key: str = "movie_id", value: str = "rating") -> DataFrame:
    """Rating rows that can count: a key and a parsed rating.  Repeats all count."""
    return ratings.where(F.col(key).isNotNull() & F.col(value).isNotNull())


def rating_sums(ratings: DataFrame, key: str = "movie_id", value: str = "rating") -> DataFrame:
    """Mergeable ``(rating_sum, rating_count)`` per key.

    The state of a union of inputs is the column-wise sum of their states, so separate
    loads can be combined with :func:`merge_sums`.
    """
    return (
        usable_ratings(ratings, key, value)
        .groupBy(key)
        .agg(F.sum(rating_cents(value)).alias("_cents"), F.count(F.lit(1)).alias("rating_count"))
        .select(key, cents_to_decimal("_cents").alias("rating_sum"), "rating_count")
    )


def merge_sums(*states: DataFrame, key: str = "movie_id") -> DataFrame:
    """Combine rating states column-wise."""
    union = states[0]
    for other in states[1:]:
        union = union.unionByName(other)
    return union.groupBy(key).agg(
        F.sum("rating_sum").cast("decimal(38,2)").alias("rating_sum"),
        F.sum("rating_count").alias("rating_count"),
    )


def means_from_sums(sums: DataFrame, key: str = "movie_id", digits: int = 4,
                    keep_exact: bool = False) -> DataFrame:
    """``key, rating`` with the mean rounded half up; optionally the exact quotient too."""
    cols = [key, half_up_mean("rating_sum", "rating_count", digits).alias("rating")]
    if keep_exact:
        cols.append(exact_quotient("rating_sum", "rating_count").alias("exact_rating"))
    return sums.select(*cols)


def movie_means(ratings: DataFrame, key: str = "movie_id", value: str = "rating", digits: int = 4,
                keep_exact: bool = False) -> DataFrame:
    """Mean rating of every rated movie; no minimum vote count, orphans included."""
    return means_from_sums(rating_sums(ratings, key, value), key, digits, keep_exact)


def join_means(movies: DataFrame, means: DataFrame, on: str = "movie_id") -> DataFrame:
    """Many-to-one inner equi-join: unrated movies and orphan ratings drop out.

    No hint: Spark broadcasts the means when its size estimate allows and adaptive
    execution re-plans from the real shuffle sizes, otherwise it sort-merges.
    """
    return movies.join(means, on, "inner")
