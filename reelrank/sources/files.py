"""Delimited files in and out.

Inputs are headed, double-quoted CSV bound to a declared schema.  Results are
semicolon-separated lines with exactly one header line in the whole output, in rank
order, written to a fresh folder (nothing is deleted to make room).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from reelrank.functions.render import FILE_QUOTE_TRIGGERS, LINE_QUOTE_TRIGGERS, decimal_text, format_line, quote_if_needed


def scan_csv(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """Headed CSV with double-quote enclosure and doubled quotes, bound to ``schema``."""
    return spark.read.csv(path, schema=schema, sep=sep, header=True, quote='"', escape='"',
                          mode="PERMISSIVE")


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, column ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def csv_view(spark: SparkSession, name: str, path: str, schema: StructType, sep: str = ",") -> None:
    """Expose a CSV file to SQL without copying it."""
    scan_csv(spark, path, schema, sep).createOrReplaceTempView(name)


def render_field(df: DataFrame, name: str, triggers=LINE_QUOTE_TRIGGERS) -> Column:
    dtype = df.schema[name].dataType.simpleString()
    if dtype == "string":
        return quote_if_needed(name, triggers)
    if dtype in ("double", "float") or dtype.startswith("decimal"):
        return decimal_text(name)
    return F.col(name).cast("string")


def _sort_keys(order) -> list[Column]:
    return [F.col(name).desc_nulls_last() if d == "desc" else F.col(name).asc_nulls_first()
            for name, d in order]


def _rendered(df: DataFrame, fields: list[str], sep: str, triggers=LINE_QUOTE_TRIGGERS) -> Column:
    return format_line([render_field(df, c, triggers) for c in fields], sep).alias("line")


def result_lines(df: DataFrame, fields: list[str], order, sep: str = ";",
                 triggers=LINE_QUOTE_TRIGGERS) -> DataFrame:
    """``line_no, line``: a header line of ``fields``, then one line per row in ``order``.

    ``order`` is a list of ``(column, "asc"|"desc")`` and may name unprinted columns
    such as a rank.  Numbering uses one window over the whole result, so use it for
    bounded results (top N per genre); :func:`write_sorted_lines` handles any size.
    """
    numbered = df.select(
        (F.row_number().over(Window.orderBy(*_sort_keys(order))) + 1).cast("int").alias("line_no"),
        _rendered(df, fields, sep, triggers),
    )
    header = df.sparkSession.createDataFrame([(1, sep.join(fields))], "line_no int, line string")
    return header.unionByName(numbered)


def single_part(df: DataFrame, fields: list[str], order, sep: str = ";") -> DataFrame:
    """The lines of a bounded result, header first, in one partition."""
    lines = result_lines(df, fields, order, sep, FILE_QUOTE_TRIGGERS)
    return lines.repartition(1).sortWithinPartitions("line_no").select("line")


def read_result(spark: SparkSession, path: str, schema: StructType, sep: str = ";") -> DataFrame:
    """The typed rows of a delivered result."""
    return spark.read.csv(path, schema=schema, sep=sep, header=True, quote='"', escape='"', multiLine=True)


def write_single_file(df: DataFrame, path: str, fields: list[str], order, sep: str = ";") -> str:
    """Write a bounded result as one text file: header, then rows in ``order``.

    One shuffle into a single partition, sorted there; suits top-N results, whose
    size does not grow with the input.
    """
    single_part(df, fields, order, sep).write.text(path)
    return path


def deliver_single_file(df: DataFrame, path: str, fields: list[str], order, schema: StructType,
                        sep: str = ";") -> DataFrame:
    """Write a bounded result as one file and return the delivered rows, read back typed.

    Reading the file back (one small part) costs less than keeping the result
    around, and what the caller gets is exactly what was delivered.
    """
    write_single_file(df, path, fields, order, sep)
    return read_result(df.sparkSession, path, schema, sep)


def write_sorted_lines(df: DataFrame, path: str, fields: list[str], order, sep: str = ";") -> str:
    """Write a result of any size as ordered part files with a single header line.

    The header row sorts before every data row, so the range-partitioned global sort
    puts it first in the first part; every task writes its own slice in parallel.
    """
    names = [name for name, _ in order]
    body = df.select(F.lit(1).alias("_h"), *[F.col(n).alias(f"_k{i}") for i, n in enumerate(names)],
                     _rendered(df, fields, sep, FILE_QUOTE_TRIGGERS))
    nullable = StructType([StructField(f.name, f.dataType, True) for f in body.schema.fields])
    header = df.sparkSession.createDataFrame(
        [tuple([0] + [None] * len(names) + [sep.join(fields)])], nullable)
    keys = [F.col("_h").asc()] + _sort_keys([(f"_k{i}", d) for i, (_, d) in enumerate(order)])
    header.unionByName(body).orderBy(*keys).select("line").write.text(path)
    return path


def write_csv(df: DataFrame, path: str, sep: str = ";", header: bool = True) -> str:
    """Spark's CSV writer with doubled quotes; each part file carries its own header."""
    df.write.csv(path, sep=sep, header=header, quote='"', escape='"')
    return path
