"""From raw documents to token ids: five steps, each written as Parquet before the next.

Toxic documents go, then exact copies, then near copies; what is left is mixed from its
sources by weight and encoded.  Every step works on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.llm import exact_dedup, jobs, mixing, near_dedup, pieces, toxicity
from reelrank.llm.common import documents, labelled_sample, stored


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that don't score as toxic."""
    return toxicity.remove_toxic(docs, toxicity.fit(labelled_sample(spark, sf_dir, "toxic", jobs.MAX_LABELLED)))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each group of near copies."""
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    return pieces.encode_and_decode(docs, jobs.tokenizer_file("piece_bpe_32k.model")).select("doc_id", "ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All steps over the stored documents."""
    docs = documents(spark, sf_dir)
    for name, step in STAGES:
        docs = stored(step(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
