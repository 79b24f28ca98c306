"""Token ids in files of byte or bit planes.

Ids are cut into blocks.  A block is transposed, so that all lowest bytes (or bits) stand
together, then all second ones, and so on; each plane is compressed with zstandard.  High
planes of small ids are nearly constant and take almost no room.

A token folder holds two Parquet tables:

* ``ids``: a row per chunk of whole documents, in ascending id order: ``slice, chunk``, the
  chunk index (``start`` within the slice, ``doc_ids``, ``sizes``) and the compressed ``planes``;
* ``slices``: a row per slice with its ``start`` among all ids.

Reading the index columns alone leaves the planes untouched.  Null and empty texts have the
end id only.  Rows without an id come first, repeated ids follow each other.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from reelrank.llm.chunks import ChunkTable, portions
from reelrank.llm.common import order_key, shuffle_partitions, slice_bounds, slice_of, text_of

BLOCK_IDS = 65_536
CHUNK_FIELDS = "slice int, chunk int, start long, n_ids long, doc_ids array<long>, sizes array<long>, planes array<binary>"


#: Python splits at these control characters, Unicode white space doesn't include them.
NOT_SPACE = re.compile("[\x1c-\x1f]")
WORD = re.compile("[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")

#: The pattern by which a tokenizer cuts normalised text into runs; tokens never cross them.
RUNS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Words of ASCII and Western European letters, which normalising only lower-cases.  ``<`` may begin a special token.
PLAIN = re.compile("[!-;=-~\xc0-\xd6\xd8-\xf6\xf8-\xff]+")
PLAIN_RUNS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z\xdf-\xf6\xf8-\xff]+|[0-9]|[^a-z0-9\xdf-\xf6\xf8-\xff]+")
#: How the vocabulary spells letters beyond ASCII: a character for each of their bytes.
SPELLED = {letter: ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(letter))[0][0] for letter in range(0xDF, 0x100)}


def words(text: str) -> list[str]:
    return WORD.findall(text) if NOT_SPACE.search(text) else text.split()


def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """The compressed planes of all blocks: 4 byte planes, or 32 bit planes, for each block."""
    pack = zstandard.ZstdCompressor(level=3).compress
    out = []
    for at in range(0, len(ids), BLOCK_IDS):
        planes = np.ascontiguousarray(ids[at: at + BLOCK_IDS], "<u4").view(np.uint8).reshape(-1, 4)
        if bits:
            planes = np.packbits(np.unpackbits(planes, axis=1, bitorder="little").T, axis=1)
        else:
            planes = planes.T
        out += [pack(np.ascontiguousarray(p).tobytes()) for p in planes]
    return out


def from_planes(planes: list[bytes], n_ids: int, bits: bool = False) -> np.ndarray:
    unpack, per_block, out = zstandard.ZstdDecompressor().decompress, 32 if bits else 4, []
    for k in range(0, len(planes), per_block):
        size = min(BLOCK_IDS, n_ids - k // per_block * BLOCK_IDS)
        block = np.stack([np.frombuffer(unpack(p), np.uint8) for p in planes[k: k + per_block]])
        if bits:
            block = np.packbits(np.unpackbits(block, axis=1, count=size).T, axis=1, bitorder="little").T
        out.append(np.ascontiguousarray(block.T).view("<u4").ravel())
    return np.concatenate([np.zeros(0, "<u4"), *out])


def drops_white_space(tokenizer_file: str) -> bool:
    """Whether the tokenizer cuts text into ``RUNS`` after changing single characters only."""
    with open(tokenizer_file, encoding="utf-8") as file:
        parts = json.load(file)
    before, cut = parts["normalizer"] or {}, parts["pre_tokenizer"] or {}
    first, *rest = cut.get("pretokenizers") or [{}]
    return (
        [n["type"] for n in before.get("normalizers", [])] == ["NFC", "Replace", "Lowercase"]
        and before["normalizers"][1] == {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
        and first == {"type": "Split", "pattern": {"Regex": RUNS}, "behavior": "Removed", "invert": True}
        and rest == [{"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]
        and all(t["special"] and not (t["lstrip"] or t["rstrip"] or t["single_word"]) and "<" in t["content"] for t in parts["added_tokens"])
    )


class WordEncoder:
    """Encodes distinct words by the runs inside them, which repeat far more often than rare words do.

    Words with characters beyond ``PLAIN`` go to the tokenizer whole.
    """

    def __init__(self, tokenizer: Tokenizer, most: int = 300_000):
        self.tokenizer, self.model, self.most = tokenizer, tokenizer.model, most
        self.runs: dict[str, list[int]] = {}

    def run_ids(self, run: str) -> list[int]:
        self.runs[run] = ids = [t.id for t in self.model.tokenize(run if run.isascii() else run.translate(SPELLED))]
        return ids

    def word_ids(self, word: str) -> list[int]:
        word = word.lower()
        if word.isalpha():
            return self.runs.get(word) or self.run_ids(word)
        return [i for run in PLAIN_RUNS.findall(word) for i in self.runs.get(run) or self.run_ids(run)]

    def __call__(self, new: list[str]) -> list[list[int]]:
        if len(self.runs) > self.most:
            self.runs.clear()
        found = [self.word_ids(w) if PLAIN.fullmatch(w) else None for w in new]
        rest = [k for k, ids in enumerate(found) if ids is None]
        for k, e in zip(rest, self.tokenizer.encode_batch_fast([new[k] for k in rest], add_special_tokens=False)):
            found[k] = e.ids
        return found


@lru_cache(maxsize=2)
def text_encoder(tokenizer_file: str) -> Callable[[list[str]], list[np.ndarray]]:
    """Encodes texts as the library does: word by word where tokens can't cross white space, else whole."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(tokenizer_file)
    if drops_white_space(tokenizer_file):
        table = ChunkTable(WordEncoder(tokenizer))
        return lambda texts: table.encode_texts(map(words, texts))
    return lambda texts: [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str, bits: bool = False,
                      id_column: str = "doc_id", text: str = "text") -> None:
    """Encode whole texts, each followed by ``end_id``, and write them to a new folder."""
    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer_file)
    name = tokenizer_file.rpartition("/")[2]
    tasks = shuffle_partitions(spark)
    keyed = docs.select(F.col(id_column).cast("long").alias("doc_id"), order_key(id_column).alias("key"), text_of(text).alias("text"))
    bounds = slice_bounds(keyed.select("key"), 4 * tasks)
    ordered = (
        keyed.select(slice_of(bounds)("key").alias("slice"), "key", "doc_id", "text")
        .repartition(tasks, "slice").sortWithinPartitions("slice", "key", F.xxhash64("text")).select("slice", "doc_id", "text")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = text_encoder(SparkFiles.get(name)), np.array([end_id], np.uint32)
        schema = pa.schema([("slice", pa.int32()), ("chunk", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()),
                            ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary()))])
        now, chunk, start, waiting = None, 0, 0, 0
        ids: list[np.ndarray] = []
        names: list[int | None] = []

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal chunk, start, waiting, ids, names
            if names:
                sizes, joined = [len(x) for x in ids], np.concatenate(ids)
                row = [now, chunk, start, len(joined), names, sizes, to_planes(joined, bits)]
                yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)
                chunk, start, waiting, ids, names = chunk + 1, start + len(joined), 0, [], []

        for batch in batches:
            slices, keys, done = batch.column(0).to_pylist(), batch.column(1).to_pylist(), 0
            for texts in portions(batch.column(2).to_pylist()):
                for found in encode(texts):
                    if slices[done] != now:
                        yield from flush()
                        now, chunk, start = slices[done], 0, 0
                    ids.append(np.concatenate([found, end]))
                    names.append(keys[done])
                    done += 1
                    waiting += len(ids[-1])
                    if waiting >= BLOCK_IDS:
                        yield from flush()
        yield from flush()

    ordered.mapInArrow(run, CHUNK_FIELDS).write.option("compression", "none").parquet(f"{folder}/ids")
    counts = spark.read.parquet(f"{folder}/ids").groupBy("slice").agg(F.sum("n_ids").alias("n_ids"))
    before = F.sum("n_ids").over(Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    counts.select("slice", F.coalesce(before, F.lit(0)).alias("first"), F.lit(bits).alias("bits")).coalesce(1).write.parquet(f"{folder}/slices")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: ``doc_id, start, n_tokens`` and ``ids`` as little-endian 32-bit integers."""
    chunks = spark.read.parquet(f"{folder}/ids").join(F.broadcast(spark.read.parquet(f"{folder}/slices")), "slice")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = from_planes(row["planes"], row["n_ids"], row["bits"])
                sizes = np.array(row["sizes"])
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - sizes), pa.array(sizes),
                    pa.array([data[e - n: e].tobytes() for e, n in zip(ends, sizes)], pa.binary()),
                ], ["doc_id", "start", "n_tokens", "ids"])

    whole = chunks.select("doc_ids", "sizes", "planes", "n_ids", "bits", (F.col("first") + F.col("start")).alias("start"))
    return whole.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
