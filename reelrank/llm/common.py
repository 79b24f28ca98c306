"""Shared pieces of the training-data operators: texts, slices in key order, stored steps."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.session import new_run_dir

LOWEST = -(2**63)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def text_of(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def order_key(column: str = "doc_id") -> Column:
    """The id as a sort key; rows without an id come first."""
    return F.coalesce(F.col(column).cast("long"), F.lit(LOWEST))


def held_out(column: str = "doc_id") -> Column:
    """True for the fifth of the ids that no model may learn from."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def stored(df: DataFrame, step: str) -> DataFrame:
    """Write a step to the shared work folder and read it back.

    Later steps start from the files, so a lost executor costs its own tasks only, and
    they read just the columns that they need.
    """
    path = new_run_dir(df.sparkSession, step)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def slice_bounds(keys: DataFrame, slices: int) -> np.ndarray:
    """Ascending keys, each one present in the data, that start the slices after the first.

    ``keys`` has one long column ``key``.  Only quantiles reach the driver: one number a slice.
    """
    shares = [i / slices for i in range(1, slices)]
    found = keys.agg(F.percentile_approx("key", shares, 20 * slices).alias("q"), F.min("key").alias("low")).first()
    return np.unique([q for q in found["q"] or [] if q > found["low"]]).astype(np.int64)


def slice_of(bounds: np.ndarray):
    """A function that gives each key its slice: the number of bounds at or below it."""

    @F.pandas_udf("int")
    def number(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, key.to_numpy(), side="right").astype(np.int32))

    return number


def labelled_sample(spark: SparkSession, tables_dir: str, label: str, max_labelled: int) -> DataFrame:
    """At most ``max_labelled`` documents with their label, none of them held out.

    An id with several labels takes the highest.  The ids are drawn by hash, so the same
    tables give the same sample; texts are read for the drawn ids only.
    """
    labels = (
        spark.read.parquet(f"{tables_dir}/labels.parquet")
        .where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out())
        .groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    )
    return documents(spark, tables_dir).select("doc_id", text_of().alias("text")).join(F.broadcast(labels), "doc_id")


def take_rows(docs: DataFrame, key: Column, plan: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` with all their columns, each as often as the plan says.

    ``plan`` has one row per id and key: ``_id, _key, _rows`` (how many rows of ``docs`` share
    them) and ``_copies`` (how many rows to return).  Only rows that repeat both id and key
    are brought together; one of them then stands for all.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_all"), F.col(id_column).alias("_own_id"), key.alias("_own_key"))
    found = rows.join(plan, F.col("_own_id").eqNullSafe(F.col("_id")) & (F.col("_own_key") == F.col("_key")))
    repeated = found.where("_rows > 1").groupBy("_id", "_key").agg(F.first("_all").alias("_all"), F.first("_copies").alias("_copies"))
    often = F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int"))).alias("_one")
    taken = found.where("_rows = 1").select("_all", "_copies").unionByName(repeated.select("_all", "_copies"))
    return taken.select("_all", often).select("_all.*")
