"""The manifest against a plain tree, on made-up rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from reelrank.llm import merkle

SCHEMA = "doc_id long, source string, text string, root string, copy string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][k: k + 16]) for k in range(0, len(levels[-1]), 16)])
    return levels


def plain_path(levels: list[list[str]], k: int) -> list[str]:
    found = []
    for level in levels[:-1]:
        run = k // 16 * 16
        found += ["".join(level[run: k]), "".join(level[k + 1: run + 16])]
        k //= 16
    return found


def plain_audit(rows: list[tuple]) -> list[tuple]:
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = {}
    for r in rows:
        trees.setdefault(r[1], []).append((r[0] is not None, r[0] or 0, sha(*map(field, r[:3])), sha(field(r[0]), field(r[1]), field(r[4])), r[0]))
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    levels = [plain_levels([x[2] for x in sorted(trees[s])]) for s in names]
    top = plain_levels([x[-1][0] for x in levels])
    found = []
    for k, s in enumerate(names):
        for place, (_, _, leaf, received, doc_id) in enumerate(sorted(trees[s])):
            path = plain_path(levels[k], place) + plain_path(top, k)
            for before, after in zip(path[::2], path[1::2]):
                received = sha(before, received, after)
            found.append((doc_id, leaf, levels[k][-1][0], top[-1][0], path, received, received == top[-1][0]))
    return found


@pytest.mark.parametrize("levels", [1, 3])
def test_audit_equals_plain_tree(spark, levels):
    rows = []
    for source, n in ((None, 3), ("", 1), ("é", 17), ("b", 257), ("hot", 700), *((f"s{k}", 1) for k in range(30))):
        rows += [(7 * k % 1009, source, None if k % 9 == 4 else f"Text {k} é", "x", f"Text {k} é" if k % 5 else "changed") for k in range(n)]
    rows += [rows[5], rows[5], (None, "b", "", None, ""), (None, "b", None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    got = [tuple(r) for r in merkle.audit(docs, ["doc_id", "source", "text"], {"text": "copy"}, levels=levels).collect()]
    assert sorted(got, key=str) == sorted(plain_audit(rows), key=str)
    assert {merkle.fold(r[1], r[4]) for r in got} == {got[0][3]}


def test_unaltered_and_empty(spark):
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"))
    assert merkle.audit(docs, ["doc_id"]).where("not verified").isEmpty()
    assert merkle.audit(docs.limit(0), ["doc_id"]).isEmpty()
