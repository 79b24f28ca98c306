"""Sketch-based estimates: distinct counts (HyperLogLog++) and approximate medians.

Both are partial aggregates: every task folds its rows into a sketch per group and only
sketches cross the shuffle, so a hot movie or a huge genre costs no more than any other group.
The registers of a distinct-count sketch are rows of their own, and only those in use exist:
millions of movies with few raters need no more memory than their raters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Registers of a distinct-count sketch; the relative standard deviation is 1.04 / sqrt(REGISTERS), 0.8%.
REGISTER_BITS = 14
REGISTERS = 1 << REGISTER_BITS
# Rank accuracy of the quantile sketch: rank error at most count / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 1000


def approx_distinct_by(df: DataFrame, group: list[str], value: str, out: str) -> DataFrame:
    """HyperLogLog estimate of the distinct non-null values of each group, by linear counting while many registers are empty."""
    code = F.xxhash64(value)
    rest = F.shiftrightunsigned(code, REGISTER_BITS)
    zeros = F.when(rest > 0, 64 - REGISTER_BITS - F.floor(F.log2(rest))).otherwise(65 - REGISTER_BITS)
    known = F.col(value).isNotNull()
    registers = df.select(*group, F.when(known, code.bitwiseAND(REGISTERS - 1).cast("int")).alias("_register"), F.when(known, zeros.cast("int")).alias("_zeros"))
    used = registers.groupBy(*group, "_register").agg(F.max("_zeros").alias("_zeros"))
    sketches = used.groupBy(*group).agg((REGISTERS - F.count("_register")).alias("_empty"), F.coalesce(F.sum(F.pow(F.lit(2.0), -F.col("_zeros"))), F.lit(0.0)).alias("_sum"))
    raw = F.lit(0.7213 / (1 + 1.079 / REGISTERS) * REGISTERS**2) / (F.col("_sum") + F.col("_empty"))
    few = (F.col("_empty") > 0) & (raw <= 2.5 * REGISTERS)
    estimate = F.when(few, REGISTERS * F.log(REGISTERS / F.col("_empty"))).otherwise(raw)
    return sketches.select(*group, F.round(estimate).cast("long").alias(out))


def approx_median_by(df: DataFrame, group: list[str], value: str, out: str,
                     accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """A value of the group whose rank lies within ``count / accuracy`` of the median rank."""
    return df.groupBy(*group).agg(F.percentile_approx(value, 0.5, accuracy).alias(out))
