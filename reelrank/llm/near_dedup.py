"""Near-duplicate documents by circulant MinHash, with every link confirmed on full sets.

A document is the set of its distinct five-word shingles; two are linked when their sets have
a Jaccard similarity of 0.75 or more.

**Signatures.**  One permutation gives each shingle a place on a circle, a second one gives each
place a rank.  Coordinate k of a signature is the smallest rank found k places further on from
any shingle, so two permutations serve all coordinates, and a shingle's ranks lie side by side
in memory.  Bands of ``ROWS`` coordinates become bucket keys; documents at the threshold meet in
none of the ``BANDS`` buckets with a chance below 1 in 40,000.

**Links.**  Equal word sequences are settled first and go on as one.  A bucket never emits all
its pairs.  Its most central member, the one with the most company over all bands, is compared
with the others, and confirmed links are merged into components.  Members still apart from
their bucket's centre meet the 16 most central ones.  Smaller buckets are thereby compared in full.  Members of larger ones that are still apart meet
by their rarest shingles: two linked sets always share one of the rarest quarter of each, in
whatever order all documents agree on, so this step loses no link.

Texts are lower-cased A-Z and cut at ASCII white space.  With fewer than five words the whole
sequence is the one shingle; null, empty and blank texts have none and are linked with nothing.
Rows that repeat an id are one document, linked by any of its texts; a row without an id is
linked with nothing.  Extra columns are ignored, or kept by :func:`drop_near_copies`.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.common import shuffle_partitions, stored, text_of

SHINGLE = 5
ROWS, BANDS = 5, 40
PLACES = 1 << 20
#: Central members that a bucket's others are compared with, round by round.
CENTRES = (1, 16)
#: Counters of shingles that order them from rare to common, whatever the size of the input.
SLOTS = 1 << 18
#: Tasks that share the partners of one document.
PARTS = 32
BASE = np.uint64(0x9E3779B97F4A7C15)
UNBASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


@lru_cache(maxsize=1)
def tables() -> tuple[np.ndarray, np.ndarray]:
    """Ranks of the places, with the circle's beginning repeated at its end, and codes of bytes."""
    draws = np.random.default_rng(7)
    ranks = draws.permutation(PLACES).astype(np.uint32)
    return np.r_[ranks, ranks[: ROWS * BANDS]], draws.integers(0, 1 << 64, 256, np.uint64)


@lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(size, b)]) for b in (BASE, UNBASE))


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(words: list[bytes], at_once: int = 50_000) -> np.ndarray:
    """Sorted 64-bit names of the distinct shingles: a polynomial in the bytes of each."""
    found = []
    for at in range(0, max(1, len(words) - SHINGLE + 1), at_once):
        part = b" ".join(words[at: at + at_once + SHINGLE - 1])
        if not part:
            break
        data = np.frombuffer(part, np.uint8)
        up, down = powers(1 << max(14, len(data).bit_length()))
        sums = np.r_[np.uint64(0), np.cumsum(tables()[1][data] * up[: len(data)])]
        gaps = np.flatnonzero(data == 32)
        begins, ends = np.r_[0, gaps + 1], np.r_[gaps, len(data)]
        n = max(1, len(begins) - SHINGLE + 1)
        begins, ends = begins[:n], ends[-n:]
        found.append(mixed((sums[ends] - sums[begins]) * down[begins]))
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)


def band_keys(names: np.ndarray) -> np.ndarray:
    """One bucket key for each band of the signature."""
    ranks = np.lib.stride_tricks.sliding_window_view(tables()[0], ROWS * BANDS)
    place = (names >> np.uint64(44)).astype(np.int64)
    least = reduce(np.minimum, (ranks[place[k: k + 2048]].min(axis=0) for k in range(0, len(place), 2048)))
    rows = least.reshape(BANDS, ROWS).astype(np.uint64)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for r in rows.T:
        key = mixed((key + r) * BASE)
    return key.view(np.int64)


def word_list(text: str) -> list[bytes]:
    return text.encode().lower().split()


def signatures(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """``doc_id, sequence`` (a digest of the words), ``n_shingles`` and the bucket keys ``bands``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        for batch in batches:
            digests, sizes, bands = [], [], []
            for t in batch.column(1):
                words = word_list(t.as_py())
                names = shingles(words)
                digests.append(xxh3_128_digest(b" ".join(words)))
                sizes.append(len(names))
                bands.append(band_keys(names) if len(names) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(digests, pa.binary()), pa.array(sizes, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "sequence", "n_shingles", "bands"])

    return docs.select(F.col(id_column).cast("long"), text_of(text).alias("_text")).mapInArrow(run, "doc_id long, sequence binary, n_shingles long, bands array<long>")


def packed(names: np.ndarray) -> bytes:
    """The upper 48 bits of each shingle's name, in ascending order."""
    return names.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def unpacked(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 6, 8), np.uint8)
    wide[:, 2:] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return wide.view("<u8").ravel()


def shingle_sets(texts: DataFrame) -> DataFrame:
    """``id, names``: the packed full set of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [packed(shingles(word_list(t.as_py()))) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["id", "names"])

    return texts.select("id", "text").mapInArrow(run, "id long, names binary")


def compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` with the number of shingles they share, and whether that links them.

    A central ``a`` may have very many partners, so they are dealt to several tasks, each of
    which gets the set of ``a`` once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            last, own, found, linked = None, None, [], []
            for k, a in enumerate(batch.column(0).to_pylist()):
                if a != last:
                    last, own = a, unpacked(batch.column(2)[k].as_py())
                both = np.concatenate([own, unpacked(batch.column(3)[k].as_py())])
                both.sort(kind="stable")
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                found.append(shared)
                linked.append(100 * shared >= 75 * (len(both) - shared))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.int64()), pa.array(linked, pa.bool_())], ["a", "b", "shared", "linked"])

    tasks = shuffle_partitions(pairs.sparkSession)
    dealt = pairs.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(PARTS)))
    own = dealt.select("a", "part").distinct().join(sets.select(F.col("id").alias("a"), F.col("names").alias("names_a")), "a")
    other = dealt.join(sets.select(F.col("id").alias("b"), F.col("names").alias("names_b")), "b")
    joined = other.repartition(tasks, "a", "part").join(own, ["a", "part"]).select("a", "b", "names_a", "names_b")
    return joined.mapInArrow(run, "a long, b long, shared long, linked boolean")


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for all ends of the links ``a, b``: the smallest id that can be reached.

    With each pass every node takes the smallest label around it and then that label's own
    label, so long paths shrink fast.  Each pass is written to the shared folder.
    """
    ends = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "link-ends")
    labels = ends.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("a")).alias("component"))
    while True:
        labels = stored(labels, "labels").select("id", "component")
        around = ends.join(labels.select(F.col("id").alias("b"), "component"), "b").groupBy("a").agg(F.min("component").alias("near"))
        hooked = labels.join(around, F.col("id") == F.col("a")).select("id", "component", F.least("component", "near").alias("to"))
        onward = labels.select(F.col("id").alias("to"), F.col("component").alias("further"))
        better = F.least("to", "further")
        moved = stored(hooked.join(onward, "to").select("id", better.alias("component"), (better != F.col("component")).alias("moved")), "moved-labels")
        if moved.where("moved").isEmpty():
            return labels
        labels = moved.select("id", "component")


def may_link() -> Column:
    """Whether two sets can be similar enough, by their sizes and what each shares with its bucket's hub.

    Two sets have at most the smaller of their shares of the hub in common, and the smaller
    of their rests.  This drops no link.
    """
    size, size_a, hub, hub_a = F.col("n_shingles"), F.col("n_shingles_a"), F.col("with_hub"), F.col("with_hub_a")
    most = F.coalesce(F.least(size, size_a, F.when(hub.isNotNull() & hub_a.isNotNull(), F.least(hub, hub_a) + F.least(size - hub, size_a - hub_a))), F.least(size, size_a))
    return most * 100 >= (size + size_a - most) * 75


def slots_of(names: np.ndarray) -> np.ndarray:
    return (names >> np.uint64(20)).astype(np.int64) % SLOTS


def slot_counts(sets: DataFrame) -> np.ndarray:
    """How many shingles of all the sets fall in each slot: a fixed number of counters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for names in batch.column(0):
                np.add.at(total, slots_of(unpacked(names.as_py())), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    total = np.zeros(SLOTS, np.int64)
    for row in sets.select("names").mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toLocalIterator():
        total[row["slot"]] = row["n"]
    return total


def rarest_shingles(sets: DataFrame, counts: np.ndarray) -> DataFrame:
    """``name, id, component, n_shingles, after``: the rarest quarter of each set, and how many shingles come after each.

    A shingle that is alone in its slot is in no other set and left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                names = unpacked(batch.column(3)[k].as_py())
                often = counts[slots_of(names)]
                order = np.lexsort((names, often))[: len(names) - -(-75 * len(names) // 100) + 1]
                at = np.flatnonzero(often[order] > 1)
                same = [pa.array([batch.column(c)[k].as_py()] * len(at), pa.int64()) for c in range(3)]
                yield pa.RecordBatch.from_arrays([pa.array(names[order[at]].view(np.int64)), *same, pa.array(len(names) - 1 - at)], ["name", "id", "component", "n_shingles", "after"])

    return sets.select("id", "component", "n_shingles", "names").mapInArrow(run, "name long, id long, component long, n_shingles long, after long")


def pairs_by_rare_shingles(own: DataFrame, sets: DataFrame, tried: int) -> DataFrame | None:
    """Pairs ``a, b`` that may link, among members still apart in buckets of more than ``tried``."""
    apart = own.groupBy("key").agg(F.count("*").alias("company"), F.min("component").alias("low"), F.max("component").alias("high"))
    crowded = apart.where((F.col("company") > tried) & (F.col("low") < F.col("high"))).select("key")
    rest = own.join(crowded, "key").select("id", "component", "n_shingles").distinct()
    rest = stored(rest.join(sets, "id"), "crowded-sets")
    if rest.isEmpty():
        return None
    rare = stored(rarest_shingles(rest, slot_counts(rest)), "rare-shingles")
    other = rare.select("name", *[F.col(c).alias(f"{c}_a") for c in ("id", "component", "n_shingles", "after")])
    # At the first shingle that two sets share, what comes after it bounds all that they share.
    most = F.least("after", "after_a") + 1
    enough = most * 100 >= (F.col("n_shingles") + F.col("n_shingles_a") - most) * 75
    met = rare.join(other, "name").where((F.col("id_a") < F.col("id")) & (F.col("component") != F.col("component_a")) & enough)
    return met.select(F.col("id_a").alias("a"), F.col("id").alias("b")).distinct()


def linked_components(members: DataFrame, docs: DataFrame) -> DataFrame | None:
    """``id, component`` of all linked documents; none if there is no link.

    ``members`` has a row per bucket and document (``key, id, n_shingles``), ``docs`` the
    texts (``id, text``).
    """
    sizes = members.groupBy("key").agg(F.count("*").alias("company")).where("company > 1")
    shared = stored(members.join(sizes, "key"), "shared-buckets")
    # A document with much company over all its buckets is central: near copies link to it first.
    weights = shared.groupBy("id").agg(F.sum("company").alias("weight"))
    shared = stored(shared.join(weights, "id").select("key", "id", "n_shingles", "weight"), "weighed-buckets")
    sets = stored(shingle_sets(docs.join(weights.select("id"), "id")), "shingle-sets")
    links, own, tried = None, shared.withColumns({"component": F.col("id"), "with_hub": F.lit(None).cast("long")}), 0
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("weight"), "id"))
    for centres in CENTRES:
        central = stored(
            own.withColumn("rank", rank).where(F.col("rank") <= centres).where(F.col("rank") > tried)
            .select("key", *[F.col(c).alias(f"{c}_a") for c in ("id", "n_shingles", "weight", "component", "with_hub")]),
            "bucket-centres",
        )
        outranked = (F.col("weight_a") > F.col("weight")) | ((F.col("weight_a") == F.col("weight")) & (F.col("id_a") < F.col("id")))
        met = own.join(central, "key").where(outranked & (F.col("component") != F.col("component_a")) & may_link())
        pairs = met.select(F.col("id_a").alias("a"), F.col("id").alias("b")).distinct()
        seen = stored(compared(pairs, sets), "compared-pairs")
        found = seen.where("linked").select("a", "b")
        first, tried = not tried, centres
        if found.isEmpty():
            break
        links = found if links is None else links.unionByName(found)
        labels = components(links)
        if first:
            hubs = central.select("key", F.col("id_a").alias("a"))
            counts = seen.select("a", F.col("b").alias("id"), F.col("shared").alias("with_hub"))
            known = F.when(F.col("a") == F.col("id"), F.col("n_shingles")).otherwise(F.col("with_hub"))
            shared = stored(shared.join(hubs, "key").join(counts, ["a", "id"], "left").withColumn("with_hub", known).drop("a"), "buckets-with-hubs")
        own = shared.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    pairs = pairs_by_rare_shingles(own, sets, tried)
    if pairs is not None:
        found = stored(compared(pairs, sets), "compared-rest").where("linked").select("a", "b")
        if not found.isEmpty():
            links = found if links is None else links.unionByName(found)
            labels = components(links)
    return None if links is None else labels


def near_classes(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``."""
    signed = stored(signatures(docs, id_column, text), "signatures")
    # Equal word sequences are one class, named by its smallest id.
    classes = stored(
        signed.where("n_shingles > 0 and doc_id is not null").groupBy("sequence")
        .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")),
        "sequence-classes",
    )
    texts = docs.select(F.col(id_column).cast("long").alias("id"), text_of(text).alias("text"))
    labels = linked_components(classes.select(F.explode("bands").alias("key"), "id", "n_shingles"), texts)
    named = classes.select("sequence", "id")
    if labels is not None:
        named = named.join(labels, "id", "left").select("sequence", F.coalesce("component", "id").alias("id"))
    found = signed.join(named.withColumnRenamed("id", "component_id"), "sequence", "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The document with the smallest id of each group, and all without near copies, with all columns."""
    dropped = near_classes(docs, id_column, text).where("not kept").select(F.col("doc_id").alias(id_column)).distinct()
    return docs.join(dropped, id_column, "left_anti")
