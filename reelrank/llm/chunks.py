"""Distinct-chunk tables: encode each distinct piece of text once, join ids back by position."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np


class ChunkTable(dict):
    """Token ids of the distinct chunks met so far, as one flat array with offsets.

    Maps a chunk to its row; new chunks get the next row and are encoded together by
    ``encode_new``.  Once the table holds ``most`` chunks, it keeps only those used most often.
    This bounds its memory and changes no result.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]], most: int = 300_000):
        super().__init__()
        self.encode, self.most = encode, most
        self.new: list[str] = []
        self.flat, self.begins, self.sizes, self.uses = (np.zeros(0, t) for t in (np.uint32, np.int64, np.int64, np.int64))

    def keep_frequent(self) -> None:
        """Halve the table at least; the counts of uses start again."""
        least = max(2, int(np.partition(self.uses, len(self.uses) // 2)[len(self.uses) // 2]) + 1)
        kept = np.flatnonzero(self.uses >= least)
        words = list(self)
        self.clear()
        self.update((words[row], k) for k, row in enumerate(kept.tolist()))
        self.flat = self.joined_from(kept)
        self.sizes = self.sizes[kept]
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.uses = np.zeros(len(kept), np.int64)

    def __missing__(self, chunk: str) -> int:
        self[chunk] = row = len(self)
        self.new.append(chunk)
        return row

    def encode_new(self) -> None:
        if not self.new:
            return
        found = list(self.encode(self.new))
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.begins = np.concatenate([self.begins, len(self.flat) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))])
        self.new = []

    def encode_texts(self, texts: Iterable[list[str]]) -> list[np.ndarray]:
        """The ids of each text, given as its chunks in order."""
        if len(self) >= self.most:
            self.keep_frequent()
        rows = [np.fromiter(map(self.__getitem__, chunks), np.int32) for chunks in texts]
        self.encode_new()
        uses = np.bincount(np.concatenate([np.zeros(0, np.int32), *rows]), minlength=len(self))
        uses[: len(self.uses)] += self.uses
        self.uses = uses
        return [self.joined_from(r) for r in rows]

    def joined_from(self, rows: np.ndarray) -> np.ndarray:
        sizes = self.sizes[rows]
        ends = np.cumsum(sizes)
        if not len(ends) or not ends[-1]:
            return np.zeros(0, np.uint32)
        return self.flat[np.arange(ends[-1]) + np.repeat(self.begins[rows] - ends + sizes, sizes)]


def portions(texts: list[str], most_chars: int = 2_000_000) -> Iterable[list[str]]:
    """The texts in order, in runs of about ``most_chars``, so that few are open at once."""
    run, size = [], 0
    for t in texts:
        run.append(t)
        size += len(t)
        if size >= most_chars:
            yield run
            run, size = [], 0
    if run:
        yield run
