"""Quality scores from a sparse set of rules over text statistics.

Boosted trees propose conjunctions such as ``symbols > 0.09 and distinct words <= 0.6``.
A lasso logistic fit keeps the few that matter, and the kept rules become one Spark
expression, so scoring reads each whole text once and never leaves the JVM.

Null and empty texts have all statistics 0 and get a score like any other text.  Repeated
rows get equal scores.  Without labels of both kinds every document scores the label share.
Extra columns of the input are ignored.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm import trees
from reelrank.llm.common import text_of

STATISTICS = ["chars", "upper", "symbols", "digits", "bars", "words", "word_length", "distinct_words", "distinct_lines"]

Rule = tuple[tuple[int, bool, float], ...]  # (statistic, at most?, bound), all of which hold


def statistics(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The statistics of each whole text, beside the columns in ``keep``."""
    t = F.col("_text")
    share_of = lambda runs: 1 - F.length(F.regexp_replace(t, runs, "")) / F.greatest(F.length(t), F.lit(1))
    some = lambda c: F.when(F.length(t) > 0, c).otherwise(0.0).cast("double")
    split = docs.select(*keep, text_of(text).alias("_text")).select(
        *keep,
        F.length(t).cast("double").alias("chars"),
        some(share_of(r"\p{Lu}+")).alias("upper"),
        some(share_of(r"[^\p{L}\p{M}\p{N}\s]+")).alias("symbols"),
        some(share_of(r"\p{N}+")).alias("digits"),
        some(1 - F.length(F.replace(t, F.lit("|"), F.lit(""))) / F.greatest(F.length(t), F.lit(1))).alias("bars"),
        F.split(t, r"\s+").alias("_words"), F.split(t, "\n").alias("_lines"),
    )
    n = F.size("_words")
    return split.select(
        *keep, "chars", "upper", "symbols", "digits", "bars", n.cast("double").alias("words"),
        (F.col("chars") / n).alias("word_length"),
        (F.size(F.array_distinct("_words")) / n).alias("distinct_words"),
        (F.size(F.array_distinct("_lines")) / F.size("_lines")).alias("distinct_lines"),
    )


def tree_rules(tree: trees.Leaf | trees.Split, path: Rule = ()) -> set[Rule]:
    """Every path from the root to a node below it."""
    if isinstance(tree, trees.Leaf):
        return {path} if path else set()
    found = {path} if path else set()
    for side, at_most in ((tree.low, True), (tree.high, False)):
        found |= tree_rules(side, (*path, (tree.feature, at_most, tree.at)))
    return found


def holds(rule: Rule, x: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([(x[:, f] <= at) == at_most for f, at_most, at in rule])


def lasso(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 400) -> tuple[float, np.ndarray]:
    """Logistic weights with an absolute-value penalty, by accelerated proximal steps."""
    a = np.hstack([np.ones((len(x), 1)), x])
    rate = 4 * len(a) / np.linalg.norm(a, 2) ** 2
    w = ahead = np.zeros(a.shape[1])
    for k in range(1, steps + 1):
        moved = ahead - rate * (a.T @ (trees.sigmoid(a @ ahead) - y)) / len(a)
        moved[1:] = np.sign(moved[1:]) * np.maximum(np.abs(moved[1:]) - rate * penalty, 0)
        ahead, w = moved + (k - 1) / (k + 2) * (moved - w), moved
    return float(w[0]), w[1:]


class QualityRules:
    """Weighted rules; ``score`` is the column of the probability of good quality."""

    def __init__(self, start: float, rules: list[tuple[Rule, float]]):
        self.start, self.rules = start, rules

    def score(self) -> Column:
        column = lambda f, at_most, at: F.col(STATISTICS[f]) <= at if at_most else F.col(STATISTICS[f]) > at
        terms = [F.when(reduce(lambda p, q: p & q, [column(*c) for c in rule]), w).otherwise(0.0) for rule, w in self.rules]
        return 1 / (1 + F.exp(-trees.total_column(self.start, terms)))


def fit(labelled: DataFrame, penalty: float = 0.0005, rounds: int = 25) -> QualityRules:
    """Learn the rules from a bounded sample with columns ``text`` and ``label`` (0 or 1)."""
    rows = np.array([tuple(r) for r in statistics(labelled, ["doc_id", "label"]).orderBy("doc_id").collect()], float).reshape(-1, 2 + len(STATISTICS))
    y, x = rows[:, 1], rows[:, 2:]
    start, forest = trees.boost(x, y, rounds=rounds, rate=0.3)
    columns: dict[bytes, Rule] = {}
    for rule in sorted(set().union(*map(tree_rules, forest)) if forest else [], key=lambda r: (len(r), r)):
        columns.setdefault(holds(rule, x).tobytes(), rule)  # of rules that agree on all rows, the shortest
    if not columns:
        return QualityRules(start, [])
    rules = list(columns.values())
    start, weights = lasso(np.column_stack([holds(r, x) for r in rules]).astype(float), y, penalty)
    return QualityRules(start, [(r, float(w)) for r, w in zip(rules, weights) if w])


def score(docs: DataFrame, model: QualityRules, keep: list[str]) -> DataFrame:
    """One row per document: the columns in ``keep`` and its ``score`` from 0 to 1."""
    return statistics(docs, keep).select(*keep, model.score().alias("score"))
