"""Components of the exact similarity join against all pairs, on made-up texts."""

import random
from itertools import combinations

import pytest

from reelrank.llm import jaccard_join

SCHEMA = "doc_id long, text string, component_id string, n_shingles string"


def shingle_set(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[k: k + 4]) for k in range(max(1, len(words) - 3))} if words else set()


def plain_components(rows: list[tuple]) -> dict:
    sets, low = {r[0]: shingle_set(r[1]) for r in rows}, {r[0]: r[0] for r in rows}
    links = [(a, b) for a, b in combinations(sorted(sets), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return {i: (len(sets[i]), low[i]) for i in sets}


def edited(words: list[str], share: float, draw: random.Random) -> list[str]:
    """The words with a stretch of them replaced."""
    n = int(len(words) * share)
    at = draw.randrange(len(words) - n + 1)
    return words[:at] + [f"x{draw.randrange(10**6)}" for _ in range(n)] + words[at + n:]


def texts() -> list[str | None]:
    draw = random.Random(5)
    found = [None, "", " \n\t ", "one", "ONE", "one two three", "one two three four", "ÉCLAIR a b c", "éclair a b c", "w " * 50_000]
    for share in (0.03, 0.08, 0.11):  # one text with many edits, at the limit and on both sides of it
        own = [f"w{share}{draw.randrange(900)}" for _ in range(120)]
        found += [" ".join(edited(own, share * draw.random() * 2, draw)) for _ in range(60)]
    chain = [f"c{k}" for k in range(90)]
    for _ in range(30):  # each one links to the one before it only
        chain = chain[5:] + [f"c{draw.randrange(10**6)}" for _ in range(5)]
        found.append(" ".join(chain))
    return found + found[10:40]


@pytest.mark.parametrize("small", [2, 16])
def test_components_equal_all_pairs(spark, monkeypatch, small):
    monkeypatch.setattr(jaccard_join, "SMALL", small)
    monkeypatch.setattr(jaccard_join, "PIVOTS", small // 4 + 2)
    order = list(range(len(texts())))
    random.Random(2).shuffle(order)
    rows = [(i, t, "x", None) for i, t in zip(order, texts())]
    got = jaccard_join.similar_classes(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == plain_components(rows)
    assert len(got) == len(rows)


def test_rows_without_id_or_links(spark):
    rows = [(None, "a b c d e", None, None), (7, "a b c d e", None, None), (7, "f g h i j", None, None), (8, None, None, None), (9, "a b c d e", None, None)]
    got = jaccard_join.similar_classes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(None, 2, None), (7, 2, 7), (7, 2, 7), (8, 0, 8), (9, 2, 9)], key=str)
    assert jaccard_join.similar_classes(spark.createDataFrame([], SCHEMA)).isEmpty()
