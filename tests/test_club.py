import pytest

from reelrank.operators import similar
from reelrank.plans import club
from table_checks import assert_same_rows, tables_dir


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_similar_movies(spark, which):
    d = tables_dir(which)
    assert_same_rows(club.similar_movies(spark, d), club.SIMILAR_MOVIES_SQL, d)


def test_active_person_is_split(spark):
    # One made-up person likes 1,000 items, two others some of them.
    rows = [(1, k) for k in range(1000)] + [(2, k) for k in range(0, 1000, 7)] + [(3, 5), (3, 7)]
    likes = spark.createDataFrame(rows, "person long, item long")
    largest = similar.block_pairs(likes, 50).selectExpr("size(items) * size(others) AS pairs", "size(items) AS n").collect()
    assert len(largest) > 150 and max(r.pairs for r in largest) < 10_000
    got = {(r.a, r.b): r.common for r in similar.common_likes(likes, 50).collect()}
    by_person = {}
    for person, item in rows:
        by_person.setdefault(person, []).append(item)
    want = {}
    for items in by_person.values():
        for a in items:
            for b in items:
                if a < b:
                    want[a, b] = want.get((a, b), 0) + 1
    assert got == want


def test_pairs_are_not_shuffled(spark):
    likes = spark.createDataFrame([(p, i) for p in range(20) for i in range(p, p + 9)], "person long, item long")
    plan = similar.most_similar(likes, 10)._jdf.queryExecution().executedPlan().toString().splitlines()
    made = next(k for k, line in enumerate(plan) if "Generate explode(" in line)
    assert not [line for line in plan[:made] if "Exchange" in line]
