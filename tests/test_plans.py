"""Physical plan shape and ordering properties of the best-rated query."""

import contextlib
import io
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from table_checks import tables_dir
from reelrank.operators.search import Search
from reelrank.plans import best_rated as b
from reelrank.sources import tables


def test_flagship_plan_prunes_limits_and_stays_in_the_jvm(spark):
    d = tables_dir("sf0.01")
    df = b.best_rated(tables.movie_catalog(spark, d), tables.user_ratings(spark, d), Search(n=10))
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    plan = buffer.getvalue()
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan
    assert len(re.findall(r"\(\d+\) Scan parquet", plan)) == 2
    assert "ReadSchema: struct<movie_id:bigint,rating:decimal(5,2)>" in plan


def _rows(seed):
    rng = random.Random(seed)
    # Made-up catalog and ratings with ties, repeats and untagged rows.
    movies = [(m, f"T{rng.randint(0, 5)} ({rng.randint(1990, 1995)})",
               rng.choice(["A|B", "B", "A", "(no genres listed)", "C|A|A"])) for m in range(1, 40)]
    movies += movies[:3]
    ratings = [(rng.randint(1, 9), rng.randint(1, 45), rng.choice([1.0, 2.5, 3.0, 4.5, 5.0]), "1")
               for _ in range(300)]
    return movies, ratings


@settings(max_examples=5, deadline=None)
@given(seed=st.integers(0, 10_000), n=st.integers(1, 6), parts=st.integers(1, 7))
def test_top_n_is_a_prefix_and_partitioning_does_not_matter(spark, seed, n, parts):
    movies, ratings = _rows(seed)
    m = spark.createDataFrame(movies, "movie_id bigint, title_year string, genres string")
    r = spark.createDataFrame(ratings, "user_id bigint, movie_id bigint, rating double, rated_at string").selectExpr(
        "user_id", "movie_id", "CAST(rating AS DECIMAL(5,2)) AS rating", "rated_at")

    def ranked(movies_df, ratings_df, k):
        out = b.best_rated(movies_df, ratings_df, Search(n=k))
        return sorted((x.genre, x.rank, x.movie_id, x.title, x.year, x.rating) for x in out.collect())

    small, bigger = ranked(m, r, n), ranked(m, r, n + 1)
    assert small == [row for row in bigger if row[1] <= n]
    shuffled = ranked(m.repartition(parts), r.repartition(parts).orderBy("user_id"), n)
    assert shuffled == small
