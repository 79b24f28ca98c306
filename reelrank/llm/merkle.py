"""Merkle manifest of a dataset: one root for all rows, and for each row a proof that it belongs.

A leaf is the SHA-256 of a row's fields.  Per source the leaves ascend by id, and every
``FAN`` neighbours become one node until a single one is left, the source's subroot.  The
subroots, ordered by source, lead to the root of the dataset in the same way.  All digests
are lowercase hex, and a node hashes the digests below it as text.

The nodes of a tree are cut into superblocks of ``FAN ** levels``, so neither a hot source nor
the whole dataset ever lies in one task.  On the way up each superblock is reduced to one node.
On the way down it is cogrouped with the outer nodes that its rows' proofs need, and one pass
reduces it again, joins the proofs and folds the leaves of the received rows with them.

Odd input: a null field differs from an empty one; rows without a source form a tree of their
own, before all others; rows without an id come first in their tree; rows that repeat an id are
leaves of their own, ordered by digest.  An empty table has no root and gives no rows.  Other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.common import stored
from reelrank.operators.ranking import rank_within_groups

FAN = 16
#: Levels of a superblock: 4,096 nodes are reduced together.
LEVELS = 3


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of the fields: ``-`` for null, else the length in bytes, a colon and the value."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]).cast("binary"), 256)


def fold(leaf: str, proof: Sequence[str]) -> str:
    """The root that a leaf and its proof lead to."""
    for before, after in zip(proof[::2], proof[1::2]):
        leaf = digest(before, leaf, after)
    return leaf


def levels_above(nodes: list[str], alone: bool, most: int) -> list[list[str]]:
    """The levels of a superblock; one that is its whole tree ends at the first single node."""
    levels = [nodes]
    while len(levels) <= most and not (alone and len(levels[-1]) == 1):
        below = levels[-1]
        levels.append([digest(*below[k: k + FAN]) for k in range(0, len(below), FAN)])
    return levels


def siblings(levels: list[list[str]], k: int) -> list[str]:
    """For each level the digests before and after the k-th node's own, within its run."""
    found = []
    for level in levels[:-1]:
        run = k - k % FAN
        found += ["".join(level[run: k]), "".join(level[k + 1: run + FAN])]
        k //= FAN
    return found


def superblocks(nodes: DataFrame, levels: int) -> DataFrame:
    """``tree, place, node``: each superblock of ``nodes`` as one node of the layer above."""

    def reduce(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        below = rows.sort_values("place")["node"].tolist()
        return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "inner": [levels_above(below, False, levels)[-1][0]], "whole": [levels_above(below, True, levels)[-1][0]]})

    cut = nodes.select("tree", "place", "node", F.expr(f"place div {FAN ** levels}").alias("block"))
    blocks = stored(cut.groupBy("tree", "block").applyInPandas(reduce, "tree string, place long, inner string, whole string"), "superblocks")
    last = blocks.groupBy("tree").agg(F.max("place").alias("last"))
    return blocks.join(last, "tree").select("tree", "place", F.when(F.col("last") == 0, F.col("whole")).otherwise(F.col("inner")).alias("node"), (F.col("last") == 0).alias("alone"))


def layers(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The layers above ``nodes``, up to the one that holds a single node for each tree."""
    found = []
    while not found or not found[-1].where("not alone").isEmpty():
        nodes = stored(superblocks(nodes, levels), "merkle-layer")
        found.append(nodes)
    return found


def with_proofs(nodes: DataFrame, outer: DataFrame, levels: int) -> DataFrame:
    """Each node with its proof, its tree's subroot and the root.

    ``outer`` has the same for the node that stands for each superblock.
    """

    def finish(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows, top = rows.sort_values("place"), above.iloc[0]
        inner = levels_above(rows["node"].tolist(), top["alone"], levels)
        proofs = [siblings(inner, k) + list(top["proof"]) for k in range(len(rows))]
        folded = [fold(leaf, proof) for leaf, proof in zip(rows["received"], proofs)]
        return rows[["tree", "place", "id", "node"]].assign(subroot=top["subroot"], root=top["root"], proof=proofs, folded_root=folded)

    cut = nodes.withColumn("block", F.expr(f"place div {FAN ** levels}"))
    return cut.groupBy("tree", "block").cogroup(outer.groupBy("tree", "place")).applyInPandas(
        finish, "tree string, place long, id long, node string, subroot string, root string, proof array<string>, folded_root string")


def down(above: list[DataFrame], top: DataFrame, levels: int) -> DataFrame:
    """The outer nodes of the lowest superblocks, from those of the trees' own roots."""
    outer = top
    for upper, lower in zip(above[:0:-1], above[-2::-1]):
        inner = lower.select("tree", "place", "node", F.col("node").alias("received"), F.lit(None).cast("long").alias("id"))
        found = with_proofs(inner, outer.join(upper.select("tree", "place", "alone"), ["tree", "place"]), levels)
        outer = stored(found.select("tree", "place", "proof", "subroot", "root"), "outer-nodes")
    return outer.join(above[0].select("tree", "place", "alone"), ["tree", "place"])


def audit(docs: DataFrame, fields: Sequence[str], received: Mapping[str, str] | None = None, source: str = "source", id_column: str = "doc_id", levels: int = LEVELS) -> DataFrame:
    """One row per document: ``doc_id, leaf, subroot, root, proof, folded_root, verified``.

    ``fields`` are hashed in this order.  ``received`` names, for fields that came back from
    elsewhere, the column that holds the value received; ``folded_root`` is computed from the
    row as received and the proof, and ``verified`` tells whether it equals the root.  The proof
    holds two texts a level: the digests before and after the own one.
    """
    as_received = [F.col((received or {}).get(f, f)) for f in fields]
    leaves = docs.select(
        F.when(F.col(source).isNull(), "").otherwise(F.concat(F.lit("="), F.col(source).cast("string"))).alias("tree"),
        F.col(id_column).cast("long").alias("id"), leaf_digest([F.col(f) for f in fields]).alias("node"), leaf_digest(as_received).alias("received"),
    )
    nodes = rank_within_groups(leaves, ["tree"], [F.col("id"), F.col("node"), F.col("received")], "place").withColumn("place", F.col("place") - 1)
    above = layers(nodes, levels)
    sources = rank_within_groups(above[-1].select(F.col("tree").alias("name"), "node", F.lit("").alias("tree")), ["tree"], [F.col("name")], "place").withColumn("place", F.col("place") - 1)
    over_all = layers(sources, levels)
    root = over_all[-1].select("tree", "place", F.array().cast("array<string>").alias("proof"), F.col("node").alias("subroot"), F.col("node").alias("root"))
    proven = with_proofs(sources.select("tree", "place", "node", F.col("node").alias("received"), F.lit(None).cast("long").alias("id")), down(over_all, root, levels), levels)
    tops = stored(
        proven.select("place", "proof", "root").join(sources.select("place", "name", "node"), "place")
        .select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("node").alias("subroot"), "root"),
        "subroots",
    )
    found = with_proofs(nodes, down(above, tops, levels), levels)
    return found.select(F.col("id").alias("doc_id"), F.col("node").alias("leaf"), "subroot", "root", "proof", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
