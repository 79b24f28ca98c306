"""Result files at a path that stays the same, so that readers always find the latest one.

A result is the one file of a text table under the work folder.  Each run replaces the rows of
that table, and nothing outside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from reelrank.sources import store
from reelrank.sources.files import read_result, single_part


def replace_single_file(df: DataFrame, source: str, name: str, fields: list[str], order, schema: StructType,
                        sep: str = ";") -> tuple[DataFrame, str]:
    """Write a bounded result of the tables in ``source`` in place of the earlier one.

    Returns the delivered rows, read back typed, and the folder that holds the file.
    """
    spark = df.sparkSession
    database = store.ensure_database(spark, store.store_for(source, "reelrank_results"))
    # Defined anew, as the session may have had another work folder before.
    table = store.recreate_table(spark, database, name, "line STRING", using="text")
    single_part(df, fields, order, sep).write.insertInto(table, overwrite=True)
    path = f"{store.database_path(spark, database)}/{name}"
    return read_result(spark, path, schema, sep), path
