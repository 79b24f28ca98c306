"""Periodic stretches against a search of every period, on made-up words."""

import random

import pytest

from reelrank.llm import periodic


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for p in range(1, len(words) // 3 + 1):
        i = 0
        while i < len(words) - p:
            start = i
            while i < len(words) - p and words[i] == words[i + p]:
                i += 1
            if i > start and i + p - start >= max(24, 3 * p):
                found.setdefault((start, i + p - start), p)
            i += i == start
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def plain_collapse(words: list[str], runs) -> str:
    dropped = {k for s, n, p in runs for k in range(s + p, s + n)}
    return " ".join(w for k, w in enumerate(words) if k not in dropped)


def looping_words(seed: int) -> list[str]:
    draw = random.Random(seed)
    n, kinds = draw.randrange(260), draw.choice([1, 2, 3, 60])
    words = [f"w{draw.randrange(kinds)}" for _ in range(n)]
    for _ in range(draw.randrange(4) if n > 30 else 0):
        start, period = draw.randrange(n), draw.randrange(1, 30)
        for k in range(start + period, min(n, start + period * draw.randrange(2, 9) + draw.randrange(period))):
            words[k] = words[k - period]
    return words


def test_runs_and_collapsed_texts(spark):
    texts = [" \n".join(looping_words(k)) for k in range(400)] + [None, "", " \t\n", "é " * 30, "a\x1cb " * 25, "a " * 23]
    rows = [(k, t, "x", 1) for k, t in enumerate(texts)] + [(3, texts[3], None, None), (None, "b " * 40, None, None)]
    got = periodic.find_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed int").repartition(4)).collect()
    want = []
    for i, t, *_ in rows:
        words = [w.decode() for w in (t or "").encode().split()]
        runs = plain_runs(words)
        want.append((i, runs, plain_collapse(words, runs)))
    assert sorted([(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in got], key=str) == sorted(want, key=str)
    assert sum(len(w[1]) for w in want) > 100


def test_no_documents(spark):
    assert periodic.find_runs(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


@pytest.mark.parametrize("unit", [1, 7, 30_000])
def test_very_long_text(unit):
    words = [b"w%d" % (k % unit) for k in range(200_000)]
    runs = periodic.runs_of([[b"start"] + words, words[:10]])
    assert runs[0].tolist() == [[1, 200_000, unit]] and not len(runs[1])
