"""SentencePiece encoding and decoding through a table of distinct marked words.

No piece of the vocabulary continues past a word into the next whitespace marker, so a text
falls into words that each begin with their markers, and every distinct one is segmented
once.  The ids are then joined back by position and equal those of the library for the whole
text.  :func:`word_bound` checks the vocabulary; others are encoded text by text.

Null reads as empty and has no ids.  Every row gives one row, repeated ones too.  Columns
other than the id and the text are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from reelrank.llm.chunks import ChunkTable, portions
from reelrank.llm.common import text_of

MARK = "▁"
MARKED_WORD = re.compile(" +[^ ]*")


def word_bound(model: sentencepiece.SentencePieceProcessor) -> bool:
    """True if no piece holds a marker after another character, and spaces are kept as they are."""
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    marked = model.id_to_piece(model.encode("a")[0]).startswith(MARK) and model.decode(model.encode("  a  b ")) == "  a  b "
    return marked and not any(MARK in p.lstrip(MARK) for p in pieces)


class PieceCodec:
    """Encodes and decodes whole texts; one per worker process."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.table = ChunkTable(self.encode_words)
        self.by_word = word_bound(self.model)

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The library puts a marker before what it encodes, so each word goes without its first."""
        alone = [self.model.piece_to_id(MARK)]
        return [ids or alone for ids in self.model.encode([w[1:] for w in words], num_threads=1)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if not self.by_word:
            return [np.asarray(ids, np.uint32) for ids in self.model.encode(texts, num_threads=1)]
        return self.table.encode_texts(MARKED_WORD.findall(" " + t.replace(MARK, " ")) if t else [] for t in texts)

    def decode(self, ids: np.ndarray) -> str:
        return self.model.decode(ids.tolist())


@lru_cache(maxsize=2)
def codec(model_file: str) -> PieceCodec:
    return PieceCodec(model_file)


def id_lists(ids: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.uint32), *ids]).astype(np.int32)))


def encode_and_decode(docs: DataFrame, model_file: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, the token ``ids`` and the text ``decoded`` from them.

    ``model_file`` is read where the job starts and sent to the executors.
    """
    docs.sparkSession.sparkContext.addFile(model_file)
    name = model_file.rpartition("/")[2]
    key = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(SparkFiles.get(name))
        for batch in batches:
            done = 0
            for texts in portions(batch.column(1).to_pylist()):
                ids = own.encode(texts)
                part = batch.column(0).slice(done, len(texts))
                done += len(texts)
                yield pa.RecordBatch.from_arrays([part, id_lists(ids), pa.array(map(own.decode, ids), pa.string())], ["id", "ids", "decoded"])

    return docs.select(id_column, text_of(text).alias("_text")).mapInArrow(run, f"`{id_column}` {key}, ids array<int>, decoded string")
