import pytest

from table_checks import assert_same_rows, tables_dir
from reelrank.plans import catalog as c

CASES = [
    (c.clean_movies, c.CLEAN_MOVIES_SQL),
    (c.clean_movies_first_year, c.CLEAN_MOVIES_FIRST_YEAR_SQL),
    (c.clean_movies_any_digits, c.CLEAN_MOVIES_ANY_DIGITS_SQL),
    (c.clean_movies_remove_year, c.CLEAN_MOVIES_REMOVE_YEAR_SQL),
    (c.split_genres_recursive, c.SPLIT_GENRES_RECURSIVE_SQL),
    (c.movie_mean_ratings, c.MOVIE_MEAN_RATINGS_SQL),
    (c.rating_sum_counts, c.RATING_SUM_COUNTS_SQL),
    (c.orphan_ratings, c.ORPHAN_RATINGS_SQL),
    (c.unrated_movies, c.UNRATED_MOVIES_SQL),
    (c.most_rated_movies, c.MOST_RATED_MOVIES_SQL),
    (c.genre_movie_counts, c.GENRE_MOVIE_COUNTS_SQL),
    (c.genre_rating_summary, c.GENRE_RATING_SUMMARY_SQL),
    (c.rating_quality_report, c.RATING_QUALITY_REPORT_SQL),
    (c.catalog_quality_report, c.CATALOG_QUALITY_REPORT_SQL),
]

OTHER_RULE_CASES = [
    (c.top_rated_first_year, c.TOP_RATED_FIRST_YEAR_SQL),
    (c.newest_any_digits, c.NEWEST_ANY_DIGITS_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_result_sql(spark, job, sql, which):
    d = tables_dir(which)
    assert_same_rows(job(spark, d), sql, d)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", OTHER_RULE_CASES, ids=[x[0].__name__ for x in OTHER_RULE_CASES])
def test_other_year_rules_end_to_end(spark, job, sql, which):
    d = tables_dir(which)
    assert_same_rows(job(spark, d), sql, d)


def test_ratings_are_dealt_out_by_their_number(spark, monkeypatch):
    from reelrank.plans import catalog
    monkeypatch.setattr(catalog, "GROUPED_ROWS", 10)
    ratings = spark.range(1000).selectExpr("id % 50 AS user_id", "id % 7 AS movie_id", "CAST(id % 3 + 1 AS DECIMAL(5,2)) AS rating", "'5' AS rated_at")
    films = spark.createDataFrame([(k, "t", "Drama") for k in range(7)], "movie_id long, title_year string, genres string")
    report = catalog.rating_quality(ratings, films)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(user_id") == 1 and ", 100)" in plan
    found = report.first()
    assert (found.total_rows, found.repeated_rows, found.rerated_pairs) == (1000, 0, 350)
