"""Small decision trees: boosted on a bounded sample, then written as Spark columns.

Fitting sees a matrix of at most some ten thousand rows.  Scoring, which sees all
documents, is a CASE expression per tree and stays in Spark's generated code.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

BINS = 48


@dataclass
class Leaf:
    value: float


@dataclass
class Split:
    feature: int
    at: float
    low: Leaf | Split
    high: Leaf | Split


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def grow(x: np.ndarray, slope: np.ndarray, weight: np.ndarray, depth: int, least: int, ridge: float) -> Leaf | Split:
    """A regression tree for the Newton step ``slope / weight``, cut at quantiles of each feature."""
    leaf = Leaf(float(slope.sum() / (weight.sum() + ridge)))
    if depth == 0 or len(x) < 2 * least:
        return leaf
    gain = lambda s, w: s * s / (w + ridge)
    best, cut = 1e-6, None
    for f in range(x.shape[1]):
        edges = np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS)[1:-1]))
        above = np.searchsorted(edges, x[:, f], side="left")
        s, w, n = (np.bincount(above, v, len(edges) + 1).cumsum() for v in (slope, weight, None))
        better = gain(s, w) + gain(s[-1] - s, w[-1] - w) - gain(s[-1], w[-1])
        better[(n < least) | (n[-1] - n < least)] = 0
        if better.max() > best:
            k = int(better.argmax())
            over = x[:, f][x[:, f] > edges[k]].min()
            best, cut = better[k], (f, float((edges[k] + over) / 2))
    if cut is None:
        return leaf
    low = x[:, cut[0]] <= cut[1]
    return Split(*cut, *(grow(x[m], slope[m], weight[m], depth - 1, least, ridge) for m in (low, ~low)))


def values(tree: Leaf | Split, x: np.ndarray) -> np.ndarray:
    if isinstance(tree, Leaf):
        return np.full(len(x), tree.value)
    return np.where(x[:, tree.feature] <= tree.at, values(tree.low, x), values(tree.high, x))


def boost(x: np.ndarray, y: np.ndarray, rounds: int = 60, depth: int = 3, rate: float = 0.2,
          least: int = 5, ridge: float = 1.0) -> tuple[float, list[Leaf | Split]]:
    """Start value and trees whose sum is the log-odds of label 1; no tree where all labels agree."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    start = float(np.log(share / (1 - share)))
    trees: list[Leaf | Split] = []
    if len(np.unique(y)) < 2:
        return start, trees
    total = np.full(len(y), start)
    for _ in range(rounds):
        p = sigmoid(total)
        tree = grow(x, rate * (y - p), p * (1 - p), depth, least, ridge)
        total += values(tree, x)
        trees.append(tree)
    return start, trees


def tree_column(tree: Leaf | Split, features: list[Column]) -> Column:
    if isinstance(tree, Leaf):
        return F.lit(tree.value)
    return F.when(features[tree.feature] <= tree.at, tree_column(tree.low, features)).otherwise(tree_column(tree.high, features))


def total_column(start: float, terms: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, terms, F.lit(start))


def isotonic(score: np.ndarray, y: np.ndarray) -> list[tuple[float, float]]:
    """Points (score, probability) of the rising step function nearest the labels.

    Neighbouring pools that break the order are merged; each pool gives its mean score
    and its smoothed share of label 1.
    """
    pools: list[list[float]] = []
    for s, v in sorted(zip(score.tolist(), y.tolist())):
        pools.append([s, v, 1.0])
        while len(pools) > 1 and (pools[-2][0] >= pools[-1][0] or pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]):
            s2, v2, n2 = pools.pop()
            s1, v1, n1 = pools[-1]
            pools[-1] = [(s1 * n1 + s2 * n2) / (n1 + n2), v1 + v2, n1 + n2]
    points = [(s, (v + 0.5) / (n + 1)) for s, v, n in pools]
    highest = np.maximum.accumulate([p for _, p in points])
    return [(s, float(p)) for (s, _), p in zip(points, highest)]


def line_column(points: list[tuple[float, float]], score: Column) -> Column:
    """The points joined by straight lines; level before the first and after the last."""
    if not points:
        return F.lit(0.5)
    out = F.when(score <= points[0][0], points[0][1])
    for (a, p), (b, q) in zip(points, points[1:]):
        out = out.when(score <= b, F.lit(p) + (score - a) * ((q - p) / (b - a)))
    return out.otherwise(points[-1][1])
