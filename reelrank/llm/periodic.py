"""Periodic stretches of a text: the same words again and again, as loops of a generator leave them.

A run is a stretch of consecutive words with smallest period q (words q apart are equal), at
least ``SHORTEST`` words and three periods long, that no neighbouring word extends.

**Candidates.**  A run with period p holds a multiple i of p such that at least nine words from i
on equal those from i + p on.  So all multiples of all periods are looked at, a harmonic series in
the length of the text, and those where the names of eight words agree are candidates.

**Extensions.**  Recompression turns the words into a run-length grammar: each round replaces
blocks of one symbol and then pairs of a left and a right symbol by new symbols.  As equal words
are parsed alike, the longest common extension of two places is found by climbing the rounds and
descending again, a few symbols in each.  Extending a candidate both ways gives its run exactly.

Words are cut at ASCII white space and compared as they are.  Null, empty and blank texts have no
words and no runs.  Every row gets a result, also rows without an id or with a repeated one;
columns other than id and text are ignored.  Texts of any length are processed whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.common import text_of

SHORTEST = 24
#: Words that must agree at a candidate; every run of SHORTEST words or more has such a place.
AGREE = 8
#: Words that are searched together, and pairs of places that are compared at once.
WORDS, PAIRS = 200_000, 4_000_000
#: Texts up to this length share one stored table of places.
COMMON_LENGTH = 8_192
ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * ODD
    return x ^ (x >> np.uint64(29))


def named(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One number for each distinct pair of numbers."""
    return np.unique(a * (b.max() + 1) + b, return_inverse=True)[1]


class Grammar:
    """A run-length grammar of a sequence that ends with a symbol found nowhere else.

    ``rounds`` has, for each round, the symbols, the place in the sequence where each one
    starts, and how many equal symbols follow each one, itself included.
    """

    def __init__(self, symbols: np.ndarray):
        self.rounds, starts = [], np.arange(len(symbols))
        while True:
            ends = np.flatnonzero(np.r_[symbols[1:] != symbols[:-1], True])
            first = np.r_[0, ends[:-1] + 1]
            left = np.repeat(ends, ends - first + 1) - np.arange(len(symbols)) + 1
            self.rounds.append((symbols, starts, left))
            if len(symbols) <= AGREE:
                return
            blocks, starts = named(symbols[first], left[first]), starts[first]
            side = mixed(blocks.astype(np.uint64) * ODD + np.uint64(len(self.rounds))) >> np.uint64(63) == 1
            pairs = max(side[:-1] & ~side[1:], ~side[:-1] & side[1:], key=np.count_nonzero)
            opens, closes = np.r_[pairs, False], np.r_[False, pairs]
            partner = np.where(opens, np.r_[blocks[1:], 0] + 1, 0)
            symbols, starts = named(blocks[~closes], partner[~closes]), starts[~closes]

    def walk(self, k: int, at: np.ndarray, to: np.ndarray, climbing: bool) -> None:
        """Move both places on while they start equal symbols of round k, when climbing until the next round takes over."""
        symbols, starts, left = self.rounds[k]
        going = np.arange(len(at))
        while len(going):
            if climbing:
                above = self.rounds[k + 1][1]
                going = going[~(begins(above, at[going])[1] & begins(above, to[going])[1])]
            a, at_start = begins(starts, at[going])
            b, to_start = begins(starts, to[going])
            equal = at_start & to_start & (symbols[a] == symbols[b])
            going, a, b = going[equal], a[equal], b[equal]
            step = np.minimum(left[a], left[b])
            at[going], to[going] = starts[a + step], starts[b + step]

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many symbols from each place i on equal those from the later place j on."""
        at, to = i.copy(), j.copy()
        for k in range(len(self.rounds) - 1):
            self.walk(k, at, to, True)
        for k in reversed(range(len(self.rounds))):
            self.walk(k, at, to, False)
        return at - i


def begins(starts: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbol that holds each place, and whether it starts there."""
    k = np.searchsorted(starts, places, side="right") - 1
    return k, starts[k] == places


def grid(length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All multiples i of all periods p, with i + p inside the text and p at most a third of it."""
    periods = np.arange(1, length // 3 + 1)
    counts = (length - 1) // periods
    cuts = np.flatnonzero(np.diff(np.cumsum(counts) // PAIRS)) + 1
    for p, n in zip(np.split(periods, cuts), np.split(counts, cuts)):
        number = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        p = np.repeat(p, n)
        yield number * p, p


@lru_cache(maxsize=1)
def common_grid() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The grid of the longest common text in the order of i + p, and how much of it each length needs."""
    i, p = (np.concatenate(x) for x in zip(*grid(COMMON_LENGTH)))
    order = np.argsort(i + p, kind="stable")
    return i[order], p[order], np.searchsorted((i + p)[order], np.arange(COMMON_LENGTH + 1))


def candidates(names: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods in texts (``starts``, ``lengths``) where eight words agree with those a period later."""
    windows = mixed(names.astype(np.uint64) + ODD)
    for width in (1, 2, 4):
        windows = mixed(windows * ODD + np.r_[windows[width:], np.zeros(width, np.uint64)])
    places, periods = [], []

    def look(i: np.ndarray, p: np.ndarray) -> None:
        found = np.flatnonzero(windows[i] == windows[i + p])
        places.append(i[found])
        periods.append(p[found])

    i, p, needed = common_grid()
    for start, length in zip(starts.tolist(), lengths.tolist()):
        if length <= COMMON_LENGTH:
            look(i[: needed[length]] + start, p[: needed[length]])
        else:
            for far, period in grid(length):
                look(far + start, period)
    return np.concatenate(places), np.concatenate(periods)


def runs_of(texts: list[list[bytes]]) -> list[np.ndarray]:
    """For each text, given as words, its runs in order: rows of start, length and period."""
    lengths = np.array([len(t) for t in texts])
    starts = np.cumsum(lengths + 1) - lengths - 1
    # A symbol of its own ends each text, so no extension leaves it.
    words, ends = [], starts + lengths
    for k, t in enumerate(texts):
        words += t
        words.append(k)
    names = pd.factorize(np.array(words, object))[0].astype(np.int64)
    long = np.flatnonzero(lengths >= SHORTEST)
    found = [np.zeros((0, 3), np.int64)] * len(texts)
    if not len(long):
        return found
    i, p = candidates(names, starts[long], lengths[long])
    if not len(i):
        return found
    order = np.lexsort((i, p))
    i, p = i[order], p[order]
    # Only texts with candidates get a grammar.
    k = np.searchsorted(starts, i, side="right") - 1
    used = np.unique(k)
    kept = np.concatenate([np.arange(starts[x], ends[x] + 1) for x in used])
    moved = np.zeros(len(texts), np.int64)
    moved[used] = np.cumsum(lengths[used] + 1) - lengths[used] - 1
    here = i - starts[k] + moved[k]
    ahead = Grammar(names[kept])
    # Read backwards, each text ends with the symbol before it; the very first one gets a new one.
    behind = Grammar(np.r_[names[kept][::-1][1:], names.max() + 1])
    last = len(kept) - 1
    stretches = []
    while len(i):
        # Candidates of one period that follow each other mostly lie in one stretch, so the first is extended.
        first = np.r_[True, (p[1:] != p[:-1]) | (i[1:] != i[:-1] + p[1:])]
        forward = ahead.common(here[first], here[first] + p[first])
        backward = behind.common(last - here[first] - p[first], last - here[first])
        stretches.append(np.c_[k[first], i[first] - backward - starts[k[first]], forward + backward + p[first], p[first]])
        rest = i >= (i[first] + forward)[np.cumsum(first) - 1]
        rest &= ~first
        i, p, k, here = i[rest], p[rest], k[rest], here[rest]
    rows = np.concatenate(stretches)
    whole = rows[:, 2] >= np.maximum(SHORTEST, 3 * rows[:, 3])
    rows = np.unique(rows[whole], axis=0)
    # Multiples of a period give the same stretch; the smallest comes first.
    rows = rows[np.r_[True, (rows[1:, :3] != rows[:-1, :3]).any(axis=1)]] if len(rows) else rows
    rows = rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]
    for x, own in zip(*np.unique(rows[:, 0], return_index=True)):
        found[x] = rows[own: np.searchsorted(rows[:, 0], x, side="right"), 1:]
    return found


def without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words outside all runs and in the first period of each, joined by a space."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)])


def find_runs(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, its ``runs`` by start and period, and the ``collapsed`` text without repeats."""
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(ids: pa.Array, texts: list[list[bytes]]) -> pa.RecordBatch:
        found = runs_of(texts)
        rows = np.concatenate(found)
        offsets = np.r_[0, np.cumsum([len(f) for f in found])]
        runs = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays([pa.array(rows[:, c]) for c in range(3)], fields=list(run_type)))
        collapsed = [without_repeats(t, f) if len(f) else b" ".join(t) for t, f in zip(texts, found)]
        return pa.RecordBatch.from_arrays([ids, runs, pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, texts, size = 0, [], 0
            for k, t in enumerate(batch.column(1)):
                texts.append(t.as_py().encode().split())
                size += len(texts[-1])
                if size >= WORDS or k == batch.num_rows - 1:
                    yield search(batch.column(0)[first: k + 1], texts)
                    first, texts, size = k + 1, [], 0

    return docs.select(F.col(id_column).cast("long"), text_of(text).alias("_text")).mapInArrow(
        run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
