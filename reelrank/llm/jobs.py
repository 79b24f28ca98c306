"""Jobs of ``(spark, tables_dir)`` that run the operators over the stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import exact_dedup, fingerprints, jaccard_join, mixing, near_dedup, pieces, quality, token_files, toxicity
from reelrank.llm.common import documents, held_out, labelled_sample
from reelrank.session import new_run_dir

#: Labelled documents that a classifier learns from, at most.
MAX_LABELLED = 8_000


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for quality; 0.3 and above counts as good."""
    model = quality.fit(labelled_sample(spark, tables_dir, "quality", MAX_LABELLED))
    scored = quality.score(documents(spark, tables_dir), model, ["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity; 0.5 and above counts as toxic."""
    model = toxicity.fit(labelled_sample(spark, tables_dir, "toxic", MAX_LABELLED))
    scored = toxicity.score(documents(spark, tables_dir), model, ["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document into SentencePiece ids and decode them again; digests of both."""
    both = pieces.encode_and_decode(documents(spark, tables_dir), tokenizer_file("piece_bpe_32k.model"))
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of half as many words again takes."""
    return mixing.choose(documents(spark, tables_dir)).select("doc_id", "size", "source_size", "target", "taken")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the row that stays for its text."""
    return exact_dedup.mark_copies(documents(spark, tables_dir))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and list each document as read back from them."""
    folder = new_run_dir(spark, "token-files")
    token_files.write_token_files(documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"), 2, folder)
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document, compared with an edit of it and with the next document."""
    found = fingerprints.compare_with_next(documents(spark, tables_dir))
    return found.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", "near_edited", "near_next",
    )


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near copies, named by the smallest id in it."""
    return near_dedup.near_classes(documents(spark, tables_dir))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the component that exact similarity links put it in."""
    return jaccard_join.similar_classes(documents(spark, tables_dir))
