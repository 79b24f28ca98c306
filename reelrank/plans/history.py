"""Every version of each movie's catalog row, so that earlier results can be explained.

The history table keeps all rows that deliveries brought, in parts by movie; those that changed
something carry a version number.  A run applies only files that it has not applied yet and
rewrites only the parts that hold their movies.  A file that arrives late, with a name before
others, takes its place in the order, as the rows around it are still there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.plans.deliveries import PARSE_MOVIE_LINES_SQL
from reelrank.session import reliable_checkpoint
from reelrank.sources import lines as parse
from reelrank.sources import store, tables

HISTORY_COLUMNS = ["movie_id", "version", "title_year", "genres", "file_name", "line_no", "is_current"]
HISTORY_DDL = "movie_id BIGINT, version INT, title_year STRING, genres STRING, file_name STRING, line_no BIGINT, is_current BOOLEAN, part INT"
#: Parts of the history table.  A movie keeps its part, so the number must not change.
PARTS = 64


def with_versions(rows: DataFrame) -> DataFrame:
    """Number the rows that differ from the one before them; others have no version.

    A movie starts with its row of the first catalog, the one without a file name.  Null and
    empty genres are the same.
    """
    order = Window.partitionBy("movie_id").orderBy(F.col("file_name").asc_nulls_first(), "line_no")
    state = F.struct("title_year", F.coalesce("genres", F.lit("")).alias("genres"))
    changed = (~state.eqNullSafe(F.lag(state).over(order))).cast("int")
    rows = rows.withColumn("_changed", changed)
    upto = F.sum("_changed").over(order.rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("version", F.when(F.col("_changed") == 1, upto).cast("int"))
    last = F.max("version").over(Window.partitionBy("movie_id"))
    return rows.withColumn("is_current", F.coalesce(F.col("version") == last, F.lit(False))).drop("_changed")


def apply_deliveries(spark: SparkSession, database: str, catalog: DataFrame, lines: DataFrame) -> DataFrame:
    """Add what is new in the catalog and in the delivered lines to the history; return all versions.

    The files are recorded last.  After a stop before that, the next run applies them again in
    place of what the stopped one left.
    """
    history = store.ensure_table(spark, database, "catalog_history", HISTORY_DDL, partitioned_by="part")
    applied = store.ensure_table(spark, database, "catalog_history_files", "file_name STRING")
    stored = spark.table(history)
    lines = lines.where(F.col("file_name").startswith(parse.CATALOG_PREFIX)).join(spark.table(applied), "file_name", "left_anti")
    files = reliable_checkpoint(lines.select("file_name").distinct())
    first = catalog.dropDuplicates(["movie_id"]).join(stored.where("file_name IS NULL").select("movie_id"), "movie_id", "left_anti")
    new = parse.parse_movie_lines(lines).unionByName(first, allowMissingColumns=True)
    new = reliable_checkpoint(new.withColumn("part", F.pmod(F.xxhash64("movie_id"), F.lit(PARTS)).cast("int")))
    parts = [row["part"] for row in new.select("part").distinct().collect()]  # at most PARTS numbers
    if parts:
        kept = stored.where(F.col("part").isin(parts)).join(files, "file_name", "left_anti")
        rows = with_versions(kept.select(*new.columns).unionByName(new))
        store.replace_partitions(reliable_checkpoint(rows), database, "catalog_history")
    files.write.insertInto(applied)
    return spark.table(history).where("version IS NOT NULL").select(*HISTORY_COLUMNS)


def catalog_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All versions of each movie's catalog row, with the delivered line that brought each one."""
    database = store.ensure_database(spark, store.store_for(tables_dir, "reelrank_history"))
    return apply_deliveries(spark, database, tables.movie_catalog(spark, tables_dir), tables.landed_lines(spark, tables_dir))


CATALOG_CHANGE_HISTORY_SQL = f"""
WITH steps AS (
  SELECT DISTINCT movie_id, title_year, genres, CAST(NULL AS VARCHAR) AS file_name, CAST(NULL AS BIGINT) AS line_no FROM movie_catalog
  UNION ALL SELECT movie_id, title_year, genres, file_name, line_no FROM ({PARSE_MOVIE_LINES_SQL})
),
changes AS (
  SELECT *, lag((title_year, coalesce(genres, ''))) OVER w IS DISTINCT FROM (title_year, coalesce(genres, '')) AS changed
  FROM steps WINDOW w AS (PARTITION BY movie_id ORDER BY file_name NULLS FIRST, line_no)
)
SELECT movie_id, CAST(row_number() OVER w AS INTEGER) AS version, title_year, genres, file_name, line_no,
       lead(1) OVER w IS NULL AS is_current
FROM changes WHERE changed WINDOW w AS (PARTITION BY movie_id ORDER BY file_name NULLS FIRST, line_no)
"""
