"""Exact duplicates, with the frequent texts taken out before the shuffle.

A Misra-Gries sketch (Spark's ``approx_top_k``) names digests that may be frequent.  Their
true counts and winners are then aggregated map-side, and this small verified table is
broadcast, so that rows of large groups are settled where they are.  All other digests have
small groups and go through an ordinary shuffle.

Texts are equal when identical after lower-casing A-Z; null counts as empty.  Of equal texts
the row with the largest id stays; rows without an id lose to all others, and of rows that
repeat both id and text one stays.  Extra columns pass through :func:`drop_copies` unchanged.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.common import stored, take_rows, text_of

#: Digests that the sketch follows; a digest with more than about one in this many rows is found.
TRACKED = 8_192
#: Frequent digests that are settled by broadcast: about 100 bytes each.
FREQUENT = 2_000


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; plain ASCII texts take the fast path, where ``lower`` does the same."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def digest(text: str = "text") -> Column:
    return F.sha2(lower_ascii(text_of(text)).cast("binary"), 256)


def mark_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    rows = stored(
        docs.select(F.col(id_column).alias("doc_id"), digest(text).alias("text_sha256"), F.monotonically_increasing_id().alias("_row")),
        "text-digests",
    )
    best = F.max(F.struct("doc_id", "_row"))
    sketch = rows.select(F.xxhash64("text_sha256").alias("h")).agg(F.expr(f"approx_top_k(h, {FREQUENT}, {TRACKED})").alias("top"))
    likely = sketch.select(F.explode("top").alias("t")).where("t.count > 1").select(F.col("t.item").alias("_hash"))
    rows = rows.withColumn("_hash", F.xxhash64("text_sha256"))
    # At most FREQUENT hashes, and as many rows after the aggregation.
    frequent = stored(
        rows.join(F.broadcast(likely), "_hash", "left_semi").groupBy("text_sha256").agg(best.alias("_best"), F.count("*").alias("group_size")),
        "frequent-digests",
    )
    settled = rows.join(F.broadcast(frequent), "text_sha256")
    group = Window.partitionBy("text_sha256")
    others = (
        rows.join(F.broadcast(frequent), "text_sha256", "left_anti")
        .withColumns({"_best": best.over(group), "group_size": F.count("*").over(group)})
    )
    columns = [
        "doc_id", F.col("_best.doc_id").alias("keep_id"), "group_size",
        (F.col("_row") == F.col("_best._row")).alias("kept"), "text_sha256",
    ]
    return settled.select(*columns).unionByName(others.select(*columns))


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows that stay, with all their columns."""
    marked = mark_copies(docs, id_column, text)
    plan = marked.groupBy(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_key")).agg(
        F.count("*").alias("_rows"), F.count_if("kept").alias("_copies")
    )
    return take_rows(docs, digest(text), plan.where("_copies > 0"), id_column)
