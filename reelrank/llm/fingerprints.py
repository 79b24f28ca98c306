"""Document fingerprints by locally consistent parsing.

A text is parsed into phrases, the phrases into longer phrases, and so on.  Where a phrase
ends depends only on the few symbols around it: deterministic coin tossing shortens each
symbol's name to the lowest bit in which it differs from its left neighbour, again until a
handful of labels is left, and phrases begin at their local minima.  Equal substrings so get
equal phrases inside, wherever they stand.  A phrase is named by a hash of what it holds.

A fingerprint is the smallest hashes of a document's phrases.  The share of the smallest
hashes of two documents that both have estimates how much text they share.

Null reads as empty.  An empty text has the empty fingerprint, which is like itself (1) and
unlike all others (0).  Equal texts have equal fingerprints.  Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.chunks import portions
from reelrank.llm.common import order_key, shuffle_partitions, slice_bounds, text_of

#: Phrases of these levels make the fingerprint: about 10 and 30 characters long.
LEVELS = (2, 3)
#: Hashes that a fingerprint keeps, 8 hex digits each.
HASHES = 64
ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit names, so that all their bits count."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def joined_runs(names: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal neighbours as one symbol, named by the symbol and their number."""
    begins = np.flatnonzero(np.r_[True, (names[1:] != names[:-1]) | (owner[1:] != owner[:-1])])
    if len(begins) == len(names):
        return names, owner
    length = np.diff(np.r_[begins, len(names)]).astype(np.uint64)
    names = names[begins]
    return np.where(length > 1, mixed(names + ODD * length), names), owner[begins]


def phrase_starts(names: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Where phrases begin; neighbours of one document have different names."""
    first = np.r_[True, owner[1:] != owner[:-1]]
    labels = names
    while True:
        left = np.r_[~labels[:1], labels[:-1]]
        left[first] = ~labels[first]  # before a document: differs in the lowest bit
        lowest = labels ^ left
        lowest &= -lowest
        labels = 2 * np.bitwise_count(lowest - np.uint64(1)).astype(np.uint64) + ((labels & lowest) != 0)
        if labels.max() < 8:
            break
    small = labels.astype(np.int8)
    dip = np.r_[True, small[1:] < small[:-1]] & np.r_[small[:-1] <= small[1:], False]
    dip[np.flatnonzero(first)[1:] - 1] = False  # the last symbol of a document never stands alone
    dip[1:] &= ~first[:-1]  # nor does the first
    return np.flatnonzero(dip | first)


def parse(names: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The phrases of the next level and the document of each."""
    names, owner = joined_runs(names, owner)
    begins = phrase_starts(names, owner)
    place = np.arange(len(names), dtype=np.int64) - np.repeat(begins, np.diff(np.r_[begins, len(names)]))
    power = np.cumprod(np.full(int(place.max()) + 1, ODD))
    return mixed(np.add.reduceat(names * power[place], begins)), owner[begins]


def fingerprints(texts: list[str]) -> list[np.ndarray]:
    """The smallest phrase hashes of each text, ascending."""
    sizes = [len(t) for t in texts]
    names = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(np.uint64)
    if not len(names):
        return [np.zeros(0, np.uint32) for _ in texts]
    names, owner, found = mixed((names + np.uint64(1)) * ODD), np.repeat(np.arange(len(texts)), sizes), []
    for level in range(1, max(LEVELS) + 1):
        names, owner = parse(names, owner)
        if level in LEVELS:
            found.append((owner.astype(np.uint64) << np.uint64(32)) | (mixed(names + np.uint64(level)) >> np.uint64(32)))
    keys = np.unique(np.concatenate(found))
    cuts = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(32))
    return [keys[a: min(b, a + HASHES)].astype(np.uint32) for a, b in zip(cuts, cuts[1:])]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the phrases of both texts that they have in common."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    most = HASHES if max(len(a), len(b)) == HASHES else len(a) + len(b)
    joint = np.concatenate([a, b])
    joint.sort()
    twice = joint[1:] == joint[:-1]
    distinct = joint[np.r_[True, ~twice]][:most]
    return float(np.count_nonzero(joint[1:][twice] <= distinct[-1]) / len(distinct))


def as_text(print_: np.ndarray) -> str:
    return print_.astype(">u4").tobytes().hex()


def with_next(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """Documents in runs of ascending id: ``place, doc_id, text``, sorted within partitions.

    An even place is a run of documents; the odd place after it repeats the document that
    follows the run, so that every document finds the next one in its own partition.
    """
    tasks = shuffle_partitions(docs.sparkSession)
    keyed = docs.select(F.col(id_column).cast("long").alias("doc_id"), order_key(id_column).alias("key"), text_of(text).alias("text"))
    bounds = slice_bounds(keyed.select("key"), 4 * tasks)
    lowest = keyed.agg(F.min("key")).first()[0]

    @F.pandas_udf("array<int>")
    def places(key: pd.Series) -> pd.Series:
        own = np.searchsorted(bounds, key.to_numpy(), side="right")
        begins = np.isin(key, bounds)
        return pd.Series([[2 * s, 2 * s - 1] if b else [2 * s, 2 * len(bounds) + 1] if k == lowest else [2 * s] for s, b, k in zip(own.tolist(), begins, key)])

    placed = keyed.select(F.explode(places("key")).alias("place"), "key", "doc_id", "text")
    return placed.repartition(tasks, F.floor(F.col("place") / 2)).sortWithinPartitions("place", "key", F.xxhash64("text")).select("place", "doc_id", "text")


def compare_with_next(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of each text and of an edit of it, and how alike they are.

    The edit replaces the last quarter of the text by the beginning of the next document.
    """
    fields = "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"

    def compared(ids: list, texts: list[str]) -> pa.RecordBatch:
        """All but the last, which is only the next of the one before it."""
        edits = [a[: len(a) - len(a) // 4] + b[: len(a) // 4] for a, b in zip(texts, texts[1:])]
        own, edited = fingerprints(texts), fingerprints(edits)
        return pa.RecordBatch.from_arrays([
            pa.array(ids[:-1], pa.int64()), pa.array([len(t) for t in texts[:-1]], pa.int64()), pa.array(edits, pa.string()),
            pa.array(map(as_text, own[:-1]), pa.string()), pa.array(map(as_text, edited), pa.string()),
            pa.array(map(likeness, own, edited), pa.float64()), pa.array(map(likeness, own, own[1:]), pa.float64()),
        ], [f.split()[0] for f in fields.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, ids, texts = None, [], []
        for batch in batches:
            places, names, done = batch.column(0).to_pylist(), batch.column(1).to_pylist(), 0
            for portion in portions(batch.column(2).to_pylist(), 500_000):
                for t in portion:
                    place, name = places[done], names[done]
                    done += 1
                    if place % 2 == 0 and place != now:
                        now, ids, texts = place, [], []
                    if place % 2 and now != place - 1:
                        continue  # the next document is already found
                    ids.append(name)
                    texts.append(t)
                    if place % 2:
                        yield compared(ids, texts)
                        now, ids, texts = None, [], []
                if len(texts) > 1:
                    yield compared(ids, texts)
                    ids, texts = ids[-1:], texts[-1:]

    return with_next(docs, id_column, text).mapInArrow(run, fields)
