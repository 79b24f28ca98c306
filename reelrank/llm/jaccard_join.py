"""Exact similarity join of documents by their four-word shingles, in the metric space of Jaccard distance.

A document is the set of its distinct shingles; two are linked when they share 85 % or more of
all their shingles, which is a distance of ``RADIUS`` or less.  The links join documents into
components.

**Regions.**  All sets are ordered by the same rule, rare shingles first.  Two linked sets then
share one of the first shingles of each, so each such shingle is a region, and documents without
a common region are too far apart.  A pivot, the document that shares its rarest shingles, is
compared with all others of its region; this settles most regions, as their documents now are in
one component.

**Recursion.**  A region that still holds several components gets more pivots.  Each document
belongs to its nearest pivot (a Voronoi cell) and is copied into every cell whose pivot is at most
two radii farther away.  By the triangle inequality, linked documents then meet in a cell.  Cells
are regions again, until they are small and compared pair by pair, unless the distances to the
pivot differ by more than the radius.  Where pivots divide a region no further, its documents meet
once more by the shingles that are rare among them.  No link is lost.

Texts are lower-cased A-Z and cut at ASCII white space.  With fewer than four words the whole
sequence is the one shingle; null, empty and blank texts have none and are linked with nothing.
Repeated rows keep a row each; a row without an id, and an id that comes with different texts, is
linked with nothing.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.common import stored, text_of
from reelrank.llm.near_dedup import compared, components, mixed, packed, word_list

SHINGLE = 4
#: Linked sets share at least this many of 100 shingles; the rest is their distance at most.
PERCENT = 85
RADIUS = 1 - PERCENT / 100
#: Pivots of a region that one pivot has not settled, and the size up to which it is compared pair by pair.
PIVOTS, SMALL = 8, 16
#: Linked sets share one more of their first shingles for each so many that they have, if as many more are taken.
PER_EXTRA = 32
#: Counters of shingles that order them from rare to common, whatever the size of the input.
SLOTS = 1 << 18
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def shingles(texts: pa.Array) -> Iterator[tuple[bytes, np.ndarray]]:
    """For each text its words, joined by spaces, and the sorted 64-bit names of its shingles."""
    for text in texts:
        words = word_list(text.as_py())
        if not words:
            yield b"", np.zeros(0, np.uint64)
            continue
        codes = pd.util.hash_array(np.array(words, object), categorize=False)
        width = min(SHINGLE, len(codes))
        names = reduce(np.add, (mixed(codes[k: len(codes) - width + 1 + k]) * FACTORS[k] for k in range(width)))
        yield b" ".join(words), np.unique(mixed(names + np.uint64(width)))


def slot_of(names: np.ndarray) -> np.ndarray:
    return (names >> np.uint64(20)).astype(np.int64) % SLOTS


def commonness(docs: DataFrame) -> np.ndarray:
    """For each slot a number from 0 to 255 that grows with the documents that hold its shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for _, names in shingles(batch.column(0)):
                np.add.at(total, slot_of(names), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    counts = docs.select("text").mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    levels = np.zeros(SLOTS, np.uint8)
    levels[counts["slot"].to_numpy(int)] = np.minimum(255, 4 * np.log2(1 + counts["n"].to_numpy(float)))
    return levels


def signatures(docs: DataFrame, levels: np.ndarray) -> DataFrame:
    """``doc_id, sequence`` (a digest of the words), ``n_shingles`` and the rarest shingles ``first``, some of which every linked set shares."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        for batch in batches:
            digests, sizes, first = [], [], []
            for words, names in shingles(batch.column(1)):
                digests.append(xxh3_128_digest(words))
                sizes.append(len(names))
                order = np.lexsort((names, levels[slot_of(names)]))[: len(names) - -(-PERCENT * len(names) // 100) + 1 + len(names) // PER_EXTRA]
                first.append(names[order].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(digests, pa.binary()), pa.array(sizes, pa.int64()), pa.array(first, pa.list_(pa.int64()))],
                ["doc_id", "sequence", "n_shingles", "first"])

    return docs.mapInArrow(run, "doc_id long, sequence binary, n_shingles long, first array<long>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``id, names``: the packed full set of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [packed(names) for _, names in shingles(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["id", "names"])

    return docs.select("doc_id", "text").mapInArrow(run, "id long, names binary")


def distances(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b, n_a, n_b`` with ``distance`` and whether it links them."""
    union = F.col("n_a") + F.col("n_b") - F.col("shared")
    return compared(pairs.select("a", "b"), sets).drop("linked").join(pairs, ["a", "b"]).select(
        "a", "b", "n_b", (1 - F.col("shared") / union).alias("distance"), (100 * F.col("shared") >= PERCENT * union).alias("linked"))


def shared_regions(rows: DataFrame) -> DataFrame:
    """Rows (``region, id, n, place``) of regions with company that can be similar enough, with the region's ``pivot, n_pivot``."""
    regions = rows.groupBy("region").agg(F.count("*").alias("size"), F.min("n").alias("least"), F.min(F.struct("place", "id", "n")).alias("pivot")).where("size > 1")
    # What follows a shared shingle, and the few before it, bound all that two sets share.
    most = F.col("n") - F.col("place") + F.floor(F.col("n") / PER_EXTRA)
    enough = (100 + PERCENT) * most >= PERCENT * (F.col("n") + F.col("least"))
    return rows.join(regions, "region").where(enough).select("region", "id", "n", "place", F.col("pivot.id").alias("pivot"), F.col("pivot.n").alias("n_pivot"))


def first_regions(classes: DataFrame) -> DataFrame:
    """``region, id, n, pivot, n_pivot``: documents that may be linked by a rare shingle.

    Most documents share a few rare shingles with others by chance.  Linked ones share more of
    them, in proportion to their size, so documents with too few are left out.

    The set of all shingles is a pivot of its own: the distance to it follows from a set's size.
    So each region is cut into bands of size, and each document also goes into the next band.
    """
    rows = classes.select("id", F.col("n_shingles").alias("n"), F.posexplode("first").alias("place", "region"))
    shared = stored(shared_regions(rows).select("region", "id", "n", "place"), "shared-shingles")
    # The smaller of two linked sets has at least PERCENT of the larger one's size.
    likely = shared.groupBy("id").agg(F.count("*").alias("found"), F.first("n").alias("n")).where(F.col("found") > F.floor(F.ceil(F.col("n") * PERCENT / 100) / PER_EXTRA))
    needed = F.col("place") <= F.col("n") - F.ceil(F.col("n") * PERCENT / 100)
    band = F.floor(F.log("n") / F.lit(-np.log(PERCENT / 100) * 1.0001))
    banded = shared.where(needed).join(likely.select("id"), "id").withColumn("band", F.explode(F.array(band, band + 1)))
    return shared_regions(banded.withColumn("region", F.xxhash64("region", "band")).drop("band")).drop("place")


def may_link(n: str, other: str) -> Column:
    """Whether sets of these sizes can be similar enough."""
    return F.least(n, other) * 100 >= F.greatest(n, other) * PERCENT


def apart(members: DataFrame) -> DataFrame:
    """The rows of regions that hold more than one component, with the region's ``size``."""
    shape = members.groupBy("region").agg(F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high"))
    return members.join(shape.where("low < high").select("region", "size"), "region")


def cells(members: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The Voronoi cells of each region, and the links of its pivots.

    Pivots have met all others of their region and are left out of the cells.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(PIVOTS))
    pivots = stored(members.groupBy("region", slot.alias("slot")).agg(F.min(F.struct("id", "n")).alias("pivot")).select("region", F.col("pivot.id").alias("a"), F.col("pivot.n").alias("n_a")), "pivots")
    others = members.join(pivots.select("region", F.col("a").alias("id")), ["region", "id"], "left_anti")
    met = stored(members.join(pivots, "region").where("id != a"), "regions-with-pivots")
    seen = stored(distances(met.select("a", F.col("id").alias("b"), "n_a", F.col("n").alias("n_b")).distinct(), sets), "pivot-distances")
    near = met.drop("far").join(seen.select("a", F.col("b").alias("id"), F.col("distance").alias("far")), ["a", "id"]).join(others.select("region", "id"), ["region", "id"], "left_semi")
    nearest = F.min("far").over(Window.partitionBy("region", "id"))
    found = near.withColumn("nearest", nearest).where(F.col("far") <= F.col("nearest") + 2 * RADIUS + 1e-9)
    return found.select(F.xxhash64("region", "a").alias("region"), "id", "n", "far", F.col("size").alias("before")), seen.where("linked").select("a", "b")


def pairs_within(members: DataFrame) -> DataFrame:
    """Pairs of a region that may be linked and are in different components."""
    other = members.select("region", *[F.col(c).alias(f"{c}_a") for c in ("id", "n", "component", "far")])
    window = F.abs(F.col("far") - F.col("far_a")) <= RADIUS + 1e-9
    met = members.join(other, "region").where((F.col("id_a") < F.col("id")) & (F.col("component") != F.col("component_a")) & may_link("n", "n_a") & window)
    return met.select(F.col("id_a").alias("a"), F.col("id").alias("b"), "n_a", F.col("n").alias("n_b")).distinct()


def pairs_by_own_shingles(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs that may be linked, where pivots no longer divide the documents of a region.

    Such documents have most shingles in common.  Ordered by how rare they are among these
    documents alone, what is peculiar to each comes first, and few of them still meet.
    """
    labels = stored(members.select("id", "component").distinct(), "crowded")
    texts = stored(docs.join(labels.select(F.col("id").alias("doc_id")), "doc_id"), "crowded-texts")
    rows = signatures(texts, commonness(texts)).select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), F.posexplode("first").alias("place", "region"))
    rows = shared_regions(stored(rows, "crowded-shingles")).drop("pivot", "n_pivot").join(labels, "id")
    other = rows.select("region", *[F.col(c).alias(f"{c}_a") for c in ("id", "n", "component", "place")])
    most = F.least(F.col("n") - F.col("place"), F.col("n_a") - F.col("place_a"))
    enough = (100 + PERCENT) * most >= PERCENT * (F.col("n") + F.col("n_a"))
    met = rows.join(other, "region").where((F.col("id_a") < F.col("id")) & (F.col("component") != F.col("component_a")) & enough)
    return met.select(F.col("id_a").alias("a"), F.col("id").alias("b"), "n_a", F.col("n").alias("n_b")).distinct()


def linked_components(classes: DataFrame, docs: DataFrame) -> DataFrame | None:
    """``id, component`` of all linked classes; none if there is no link."""
    # Regions with the same pivot go on as one: their documents have known distances to it.
    met = stored(first_regions(classes).where("id != pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b"), F.col("n_pivot").alias("n_a"), F.col("n").alias("n_b")).distinct(), "first-regions")
    ids = met.select(F.col("a").alias("doc_id")).unionByName(met.select(F.col("b").alias("doc_id"))).distinct()
    sets = stored(shingle_sets(docs.join(ids, "doc_id")), "region-sets")
    first = stored(distances(met, sets), "first-pivots")
    own = first.select(F.col("a").alias("region"), F.col("b").alias("id"), F.col("n_b").alias("n"), F.col("distance").alias("far"), F.lit(None).cast("long").alias("before"))
    links, labels, found = None, None, first.where("linked").select("a", "b")
    while True:
        if not found.isEmpty():
            links = found if links is None else links.unionByName(found)
            labels = components(links)
        named = own.withColumn("component", F.col("id")) if labels is None else own.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
        rest = stored(apart(named), "regions-apart")
        if rest.isEmpty():
            return labels
        small, divided = F.col("size") <= SMALL, F.coalesce(4 * F.col("size") <= 3 * F.col("before"), F.lit(True))
        pairs = pairs_within(rest.where(small))
        if not (crowded := rest.where(~small & ~divided)).isEmpty():
            pairs = pairs.unionByName(pairs_by_own_shingles(crowded, docs)).distinct()
        own, by_pivots = cells(rest.where(~small & divided), sets)
        found = stored(by_pivots.unionByName(distances(pairs, sets).where("linked").select("a", "b")), "further-links")


def similar_classes(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``, the smallest id that links lead to."""
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), text_of(text).alias("text"))
    signed = stored(signatures(docs, commonness(docs)), "shingle-signatures")
    code = F.xxhash64("sequence")
    unclear = signed.groupBy("doc_id").agg((F.min(code) < F.max(code)).alias("unclear")).where("unclear")
    # Equal word sequences are one class, named by its smallest id.
    classes = stored(
        signed.where("n_shingles > 0 and doc_id is not null").join(unclear, "doc_id", "left_anti").groupBy("sequence")
        .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("first").alias("first")),
        "word-sequences",
    )
    labels = linked_components(classes, docs)
    named = classes.select("sequence", F.col("id").alias("component_id"))
    if labels is not None:
        named = classes.select("sequence", "id").join(labels, "id", "left").select("sequence", F.coalesce("component", "id").alias("component_id"))
    found = signed.select("doc_id", "n_shingles", "sequence").join(unclear, "doc_id", "left").join(named, "sequence", "left")
    linked = F.when(F.col("doc_id").isNotNull() & F.col("unclear").isNull(), F.col("component_id"))
    return found.select("doc_id", "n_shingles", F.coalesce(linked, "doc_id").alias("component_id"))
