import contextlib
import io
import unicodedata

import pyarrow.parquet as pq
import pytest

from reelrank.functions.title_keys import title_words
from reelrank.plans import changes, suggestions
from reelrank.plans.best_rated import CLEAN_ROWS_SQL
from table_checks import assert_same_rows, duck, tables_dir


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_best_rated_changes(spark, which):
    d = tables_dir(which)
    assert_same_rows(changes.best_rated_changes(spark, d), changes.BEST_RATED_CHANGES_SQL, d)


def test_only_films_near_the_top_are_sorted_for_a_month(spark):
    spans = spark.range(2000).selectExpr("id AS movie_id", "CAST(id % 500 AS DOUBLE) / 100 AS rating", "concat('t', id) AS title", "2000 AS year", "'Drama' AS genre",
                                         "CAST(id % 3 AS INT) AS since", "50 AS until", "CAST(floor(id % 500 / 5) AS INT) AS step")
    rows = [(r.month, r.rating) for r in changes.contenders(spans, 10).collect()]
    assert len(rows) < 50 * 40
    for month in range(50):
        best = sorted((k % 500 / 100 for k in range(2000) if k % 3 <= month), reverse=True)[:10]
        assert sorted((rating for at, rating in rows if at == month), reverse=True)[:10] == best


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_suggestions_equal_plain_lists(spark, which):
    d = tables_dir(which)
    movies = duck(d).execute("WITH " + CLEAN_ROWS_SQL + """
        SELECT DISTINCT movie_id, title, year, (SELECT count(rating) FROM user_ratings r WHERE r.movie_id = clean.movie_id) FROM clean""").fetchall()
    lists = {}
    for movie_id, title, year, ratings in movies:
        plain = "".join(c for c in unicodedata.normalize("NFD", title) if not unicodedata.combining(c)).lower()
        words = "".join(c if c.isalpha() or unicodedata.category(c)[0] == "N" else " " for c in plain).split()
        for start in {w[:k] for w in words for k in range(1, len(w) + 1)}:
            lists.setdefault(start, []).append((-ratings, movie_id, title, year))
    want = {(s, k + 1, m, t, y, -r) for s, rows in lists.items() for k, (r, m, t, y) in enumerate(sorted(rows)[:10])}
    got = suggestions.search_box_suggestions(spark, d)
    assert {tuple(r) for r in got.collect()} == want
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")  # so that the plan tells the buckets read
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        got.where("beginning = 'lo'").explain("formatted")
    spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
    assert "SelectedBucketsCount: 1 out of" in plan.getvalue()


def test_title_words():
    assert title_words("L'Été à 2 Łódź, été") == ["2", "a", "ete", "l", "łodz"] and title_words(None) == []
