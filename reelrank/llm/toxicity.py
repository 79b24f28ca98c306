"""Toxicity scores: boosted trees over dense features, with isotonic calibration.

The features are the density of lexicon words, how many of them stand next to a
second-person word, shouting (capitals, exclamation marks) and obfuscated spellings.  The
lexicon is learned from labelled documents: words and word beginnings that toxic documents
use and clean ones don't, so it follows the languages that the labels cover.

Null and empty texts have all features 0 and score low.  Repeated rows get equal scores.
Without labels of both kinds every document scores the label share.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm import trees
from reelrank.llm.common import text_of

#: Second-person words in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros".split()
)
STEMS = (4, 5)
NEAR = 3
WORD = re.compile(r"[^\W_]+(?:[@$*!0-9]+[^\W_]+)*")
#: Starts at the beginning of a run of letters only, so long runs are read once.
OBFUSCATED = re.compile(r"(?<![^\W\d_])[^\W\d_]+[@$*!0-9]+[^\W\d_]+")
LEXICAL = "hits double, kinds double, density double, addressed double, obfuscated double"
FEATURES = ["hits", "kinds", "density", "addressed", "obfuscated", "capitals", "exclamations", "symbols"]


def entries(word: str) -> list[str]:
    """What the lexicon may hold for a word: itself, and its beginnings marked with a dash."""
    return [word, *(f"{word[:n]}-" for n in STEMS if len(word) >= n)]


class Listed(dict):
    """Whether a word is in the lexicon, remembered for words already seen (a bounded number)."""

    def __init__(self, lexicon: frozenset[str], most: int = 200_000):
        super().__init__()
        self.lexicon, self.most = lexicon, most

    def __missing__(self, word: str) -> bool:
        if len(self) >= self.most:
            self.clear()
        self[word] = found = any(e in self.lexicon for e in entries(word))
        return found


def lexical_features(text: str, listed: Listed) -> tuple[float, ...]:
    words = WORD.findall(text.lower())
    hits = [i for i, bad in enumerate(map(listed.__getitem__, words)) if bad]
    odd = len(OBFUSCATED.findall(text)) if words else 0
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR): i + NEAR + 1]) for i in hits)
    n = max(len(words), 1)
    return len(hits), len({words[i] for i in hits}), len(hits) / n, near / n, odd / n


def lexicon_features(lexicon: frozenset[str]):
    @F.pandas_udf(LEXICAL)
    def features(text: pd.Series) -> pd.DataFrame:
        listed = Listed(lexicon)
        rows = [lexical_features(t, listed) for t in text]
        return pd.DataFrame(np.array(rows, float).reshape(-1, 5), columns=FEATURES[:5])

    return features


def feature_columns(lexicon: frozenset[str], text: str = "text") -> Column:
    """One struct column with all features of a text."""
    t = text_of(text)
    share_of = lambda runs: 1 - (F.length(F.regexp_replace(t, runs, "")) + 1) / (F.length(t) + 1)
    return F.struct(
        lexicon_features(lexicon)(t).alias("words"), share_of(r"\p{Lu}+").alias("capitals"),
        share_of("!+").alias("exclamations"), share_of(r"[^\p{L}\p{M}\p{N}\s]+").alias("symbols"),
    )


def flat(features: Column) -> list[Column]:
    return [features["words"][f] for f in FEATURES[:5]] + [features[f] for f in FEATURES[5:]]


def learn_lexicons(labelled: DataFrame, least: int = 5, share: float = 0.9) -> list[frozenset[str]]:
    """Lexicons from the first half, the second half and all of the labelled documents.

    An entry is in at least ``least`` toxic documents, and at least ``share`` of the
    documents that have it are toxic, both classes weighed alike.
    """
    known = F.udf(lambda t: list({e for w in set(WORD.findall(t.lower())) for e in entries(w)}), "array<string>")
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2))
    counted = (
        labelled.select(half.alias("half"), "label", F.explode(known("text")).alias("entry"))
        .groupBy("entry").agg(*[F.count_if((F.col("half") == h) & (F.col("label") == y)).alias(f"n{h}{y}") for h in (0, 1) for y in (0, 1)])
        .where(F.col("n01") + F.col("n11") >= least).where("n01 + n11 > n00 + n10")
    )
    sizes = labelled.agg(*[F.count_if((half == h) & (F.col("label") == y)).alias(f"n{h}{y}") for h in (0, 1) for y in (0, 1)]).first()
    rows, found = counted.collect(), []
    for halves in ("0", "1", "01"):
        bad, good = (max(1, sum(sizes[f"n{h}{y}"] for h in halves)) for y in (1, 0))
        of = lambda r, y: sum(r[f"n{h}{y}"] for h in halves)
        found.append(frozenset(r["entry"] for r in rows if of(r, 1) >= least and of(r, 1) / bad >= share * (of(r, 1) / bad + (of(r, 0) + 0.1) / good)))
    return found


@dataclass
class ToxicityModel:
    lexicon: frozenset[str]
    start: float
    forest: list
    points: list[tuple[float, float]]

    def score(self, features: str) -> Column:
        """The calibrated probability, from a struct column made by ``feature_columns``.

        The features are bound once and then named by all trees; otherwise a filter on the
        score would work them out anew wherever a tree asks for one.
        """
        odds = lambda f: trees.total_column(self.start, [trees.tree_column(t, flat(f)) for t in self.forest])
        return F.transform(F.transform(F.array(features), odds), lambda s: trees.line_column(self.points, s))[0]


def fit(labelled: DataFrame) -> ToxicityModel:
    """Learn from a bounded sample with columns ``doc_id``, ``text`` and ``label`` (0 or 1).

    Each half gets its features from the lexicon of the other half, so that the trees see
    lexicon hits as they are on new documents.  Trees are fitted on four fifths of the rows
    and calibrated on the rest.
    """
    first, second, whole = learn_lexicons(labelled)
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2))
    parts = [labelled.where(half == h).select("doc_id", "label", feature_columns(other).alias("f")) for h, other in ((0, second), (1, first))]
    rows = parts[0].unionByName(parts[1]).select("doc_id", "label", *flat(F.col("f"))).orderBy("doc_id").collect()
    data = np.array([tuple(r) for r in rows], float).reshape(-1, 2 + len(FEATURES))
    y, x = data[:, 1], data[:, 2:]
    rest = np.arange(len(y)) % 5 == 4
    start, forest = trees.boost(x[~rest], y[~rest], rounds=40)
    total = start + sum((trees.values(t, x[rest]) for t in forest), np.zeros(rest.sum()))
    return ToxicityModel(whole, start, forest, trees.isotonic(total, y[rest]) if forest else [(0.0, float(trees.sigmoid(start)))])


def score(docs: DataFrame, model: ToxicityModel, keep: list[str]) -> DataFrame:
    """One row per document: the columns in ``keep`` and its ``score`` from 0 to 1."""
    found = docs.select(*keep, feature_columns(model.lexicon).alias("_features"))
    return found.select(*keep, model.score("_features").alias("score"))


def remove_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    found = docs.select(row, feature_columns(model.lexicon).alias("_features"))
    return found.where(model.score("_features") < threshold).select("_row.*")
