"""Mixing sources to target weights by cube-method balanced sampling.

Each source has a target in words.  A document is taken floor(target / source size) times
for sure and once more with the fractional rest as its inclusion probability.  The cube
method moves these probabilities to 0 or 1 without changing two totals of the source: the
words and the documents taken.  Every step picks three undecided documents and moves them
along the one direction that leaves both totals as they are, until one of them is decided.

Documents are balanced in blocks of bounded size.  A block leaves at most two undecided ones;
those meet again in new blocks, until a source has one block left, whose last
few documents are landed on the choice nearest the word total.  No task ever holds a whole source.

Null texts have size 0; so do empty ones, and they are taken or not like others.  A null source
is a source of its own, the last.  Repeated rows are separate documents.  Reruns agree.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.common import stored, take_rows, text_of

BLOCK = 4_000
#: Documents that wait for the landing; it tries all choices of these and of two more.
LANDED = 12
WORD = r"[^\x20\x09-\x0D]+"
SURE = 1e-9


def source_targets(sized: DataFrame, weights: Sequence[int], share: float, most: float) -> DataFrame:
    """Target words per source: ``source, source_size, target``.

    The total is ``share`` times all sizes, split by weight; a source stops at ``most`` times
    its size and the rest is shared again among the others by weight.  Sources take the
    weights in turn, in code point order with null last.  The table has a row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    sources = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", turn), "source-sizes")
    full = F.col("source_size") * most
    total, level = sources.agg(F.sum("source_size")).first()[0] or 0, -1.0
    while True:  # each pass fills at least one more source, or ends
        filled = full <= F.col("weight") * F.lit(level)
        used, left = sources.agg(F.sum(F.when(filled, full).otherwise(0.0)), F.sum(F.when(~filled, F.col("weight")))).first()
        raised = (share * total - used) / left if left else level
        if raised <= level or not left:
            break
        level = raised
    return sources.select("source", "source_size", F.least(full, F.col("weight") * F.lit(max(level, 0.0))).cast("double").alias("target"))


def flight(size: np.ndarray, chance: np.ndarray, seed: int) -> np.ndarray:
    """Move the chances of one block to 0 or 1, all but two at most; both totals stay."""
    draws = random.Random(seed)
    p, open_ = chance.astype(float).tolist(), []
    s = size.astype(float).tolist()
    for k in range(len(p)):
        if not SURE < p[k] < 1 - SURE:
            continue
        open_.append(k)
        if len(open_) < 3:
            continue
        a, b, c = open_
        move = (s[b] - s[c], s[c] - s[a], s[a] - s[b])
        if move == (0, 0, 0):
            move = (1.0, -1.0, 0.0)
        ahead, back = (min(((1 - p[i]) if m * way > 0 else p[i]) / abs(m) for i, m in zip(open_, move) if m) for way in (1, -1))
        step = ahead if draws.random() * (ahead + back) < back else -back  # chances keep their expectation
        for i, m in zip(open_, move):
            p[i] += step * m
        open_ = [i for i in open_ if SURE < p[i] < 1 - SURE]
    return np.array(p)


def landing(size: np.ndarray, chance: np.ndarray, words: float, count: float) -> np.ndarray:
    """Decide the last documents: of all choices, the one nearest the expected words, then documents."""
    last = np.flatnonzero((chance > SURE) & (chance < 1 - SURE))
    choices = np.arange(2 ** len(last))[:, None] >> np.arange(len(last)) & 1
    sure = np.delete(np.arange(len(chance)), last)
    words_off = np.abs(choices @ size[last] + size[sure] @ chance[sure] - words)
    count_off = np.abs(choices.sum(axis=1) + chance[sure].sum() - count)
    p = chance.copy()
    p[last] = choices[np.lexsort((count_off, words_off))[0]]
    return p


def balance(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values(["_order", "_row"]).reset_index(drop=True)
    size, chance = group["size"].to_numpy(float), group["chance"].to_numpy(float)
    seed = int(group["_order"].iloc[0])
    if not group["last"].iloc[0]:
        chance = flight(size, chance, seed)
    else:
        words, count = size @ chance, chance.sum()
        # Some documents of all sizes wait for the landing, so that it can meet the total.
        waiting = np.argsort(size, kind="stable")[np.unique(np.linspace(0, len(size) - 1, LANDED).astype(int))]
        flying = np.setdiff1d(np.arange(len(size)), waiting)
        chance[flying] = flight(size[flying], chance[flying], seed)
        chance = landing(size, chance, words, count)
    return group[["_row", "_order", "source_id", "size", "last"]].assign(chance=chance)


def row_hash(id_column: str, text: str) -> Column:
    return F.xxhash64(F.col(id_column), text_of(text))


def choose(docs: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
           id_column: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, copies, taken``, and the hash ``_order`` of id and text."""
    sized = stored(
        docs.select(
            F.monotonically_increasing_id().alias("_row"), F.col(id_column).alias("doc_id"), F.col(source).cast("string").alias("source"),
            row_hash(id_column, text).alias("_order"),
            F.regexp_count(text_of(text), F.lit(WORD)).cast("long").alias("size"),
        ),
        "document-sizes",
    )
    targets = stored(source_targets(sized, weights, share, most), "source-targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).select(
        "_row", "doc_id", F.coalesce(F.xxhash64(targets["source"]), F.lit(0)).alias("source_id"), "size", "source_size", "target",
        F.floor(rate).alias("sure"), (rate - F.floor(rate)).alias("chance"), "_order",
    )
    planned = stored(planned, "planned-copies")
    undecided = planned.where(f"chance > {SURE} and chance < {1 - SURE}").select("_row", "_order", "source_id", "size", "chance")
    decided, salt = [], 0
    while True:
        counts = undecided.groupBy("source_id").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
        blocks = undecided.join(counts, "source_id").withColumns({
            "last": F.col("blocks") == 1, "block": F.pmod(F.xxhash64("_order", F.lit(salt)), "blocks"),
        })
        moved = stored(
            blocks.select("_row", "_order", "source_id", "size", "chance", "last", "block").groupBy("source_id", "block")
            .applyInPandas(balance, "_row long, _order long, source_id long, size long, last boolean, chance double"),
            "balanced-blocks",
        )
        settled = F.col("last") | ~F.col("chance").between(SURE, 1 - SURE)
        decided.append(moved.where(settled).select("_row", F.round("chance").cast("long").alias("extra")))
        undecided = moved.where(~settled).drop("last")
        salt += 1
        if undecided.isEmpty():
            break
    extra = decided[0]
    for more in decided[1:]:
        extra = extra.unionByName(more)
    copies = F.col("sure") + F.coalesce("extra", F.round("chance").cast("long"))
    return planned.join(extra, "_row", "left").select("doc_id", "_order", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def mix(docs: DataFrame, id_column: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The mixed documents with all their columns: each row as often as it is taken."""
    chosen = choose(docs, id_column=id_column, text=text, **options)
    plan = chosen.groupBy(F.col("doc_id").alias("_id"), F.col("_order").alias("_key")).agg(F.count("*").alias("_rows"), F.sum("copies").alias("_copies"))
    return take_rows(docs, row_hash(id_column, text), plan.where("_copies > 0"), id_column)
