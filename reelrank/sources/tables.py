"""Read the stored Parquet tables, binding columns by position with declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelrank.schemas import TABLE_SCHEMAS


def bind_by_position(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast the first ``len(schema)`` columns of ``df`` to the declared fields.

    Only a projection: Parquet still prunes unread columns and receives pushed filters.
    """
    if len(df.columns) < len(schema.fields):
        raise ValueError(f"expected at least {len(schema.fields)} columns, found {df.columns}")
    return df.select(
        [F.col(f"`{name}`").cast(field.dataType).alias(field.name)
         for name, field in zip(df.columns, schema.fields)]
    )


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema."""
    schema = schema or TABLE_SCHEMAS.get(name)
    df = spark.read.parquet(table_path(tables_dir, name))
    return bind_by_position(df, schema) if schema is not None else df


def movie_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movie_catalog")


def user_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_ratings")


def rating_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rating_events")


def landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_lines")


def search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_requests")


def club_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "club_films")


def club_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "club_ratings")
