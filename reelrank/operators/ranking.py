"""Ranking within groups: top N, exact row numbers for whole groups, ordered lists.

Rank orders are lists of sort columns.  ``movie_id`` closes every order so that ranks
are stable; rows that tie on all of them are copies of each other.

Top N uses ``row_number`` over a window partitioned by the group.  For N up to
``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default) Spark inserts a
``WindowGroupLimit`` on both sides of the shuffle, so each task keeps only N rows per
group before anything moves and a hot genre never lands whole in one task.

Numbering whole groups (no N) cannot be cut early.  :func:`rank_within_groups` does it
without a per-group task: a range-partitioned global sort spreads even a giant group
over many tasks, each row gets its position inside its sorted partition, and a small
table of per-(partition, group) counts turns positions into group-wide row numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.session import reliable_checkpoint

# Best first: rating desc, year desc, title asc (code points), movie_id asc.
BEST_RATED_ORDER = (("rating", "desc"), ("year", "desc"), ("title", "asc"), ("movie_id", "asc"))
# Newest first: year desc, title asc (code points), movie_id asc.
NEWEST_ORDER = (("year", "desc"), ("title", "asc"), ("movie_id", "asc"))


def order_columns(order) -> list[Column]:
    cols = []
    for item in order:
        if isinstance(item, Column):
            cols.append(item)
            continue
        name, direction = item
        c = F.col(name)
        cols.append(c.desc() if direction == "desc" else c.asc())
    return cols


def window_limit_threshold(spark) -> int:
    return int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000"))


def top_n_per_group(df: DataFrame, group: list[str], order, n: int | None,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group, with the rank in ``rank_col``.

    ``n=None`` keeps every row; ``n<=0`` keeps none.
    """
    if n is not None and n <= 0:
        return df.withColumn(rank_col, F.lit(None).cast("int")).where(F.lit(False))
    if n is None or n > window_limit_threshold(df.sparkSession):
        ranked = rank_within_groups(df, group, order, rank_col)
        return ranked if n is None else ranked.where(F.col(rank_col) <= n)
    w = Window.partitionBy(*group).orderBy(*order_columns(order))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def rank_within_groups(df: DataFrame, group: list[str], order, rank_col: str = "rank",
                       partitions: int | None = None) -> DataFrame:
    """Exact row number 1..size within each group (64-bit), without sending a group to one task."""
    keys = [F.col(g).asc() for g in group] + order_columns(order)
    # Without an explicit count, adaptive execution sizes the range partitions from
    # the data; it only merges neighbouring ranges, so the global order holds.
    spread = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    placed = (
        spread
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    # Freeze partition contents: range bounds come from sampling, so positions are
    # only meaningful for one materialization of the sorted data.
    frozen = reliable_checkpoint(placed)
    stats = frozen.groupBy("_part", *group).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first")
    )
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    # The statistics hold one row per (partition, group); adaptive execution sees
    # their real size at run time and broadcasts them when they are small.
    ranked = frozen.join(stats, ["_part", *group])
    rank = F.col("_pos") - F.col("_first") + F.col("_before") + 1
    return ranked.withColumn(rank_col, rank).drop("_part", "_pos", "_rows", "_first", "_before")


def sort_by_group_order(df: DataFrame, group: list[str], order) -> DataFrame:
    """Global sort by group then rank order (range-partitioned, so big groups split)."""
    return df.orderBy(*[F.col(g).asc() for g in group], *order_columns(order))


def collect_ranked_lists(ranked: DataFrame, group: list[str], rank_col: str, fields: list[str],
                         out: str = "movies") -> DataFrame:
    """One row per group holding its rows as a list ordered by rank.

    Apply a top-N first: the list of a group is built in one task.
    """
    item = F.struct(F.col(rank_col).alias(rank_col), *[F.col(f) for f in fields])
    return ranked.groupBy(*group).agg(F.sort_array(F.collect_list(item)).alias(out))


def preview(df: DataFrame, order, n: int = 9) -> DataFrame:
    """First ``n`` rows of the whole ordered result (a top-k per task, then one merge)."""
    return df.orderBy(*order_columns(order)).limit(n)
