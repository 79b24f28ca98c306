import pytest

from table_checks import assert_same_rows, tables_dir
from reelrank.operators.search import Search
from reelrank.plans import best_rated, searches as s

CASES = [
    (s.top_rated_sql_views, s.TOP_RATED_SQL_VIEWS_SQL),
    (s.top_rated_sql_routine, s.TOP_RATED_SQL_ROUTINE_SQL),
    (s.answer_search_requests, s.ANSWER_SEARCH_REQUESTS_SQL),
    (s.newest_for_search_requests, s.NEWEST_FOR_SEARCH_REQUESTS_SQL),
    (s.search_request_validation, s.SEARCH_REQUEST_VALIDATION_SQL),
    (s.format_result_lines, s.FORMAT_RESULT_LINES_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_result_sql(spark, job, sql, which):
    t = tables_dir(which)
    assert_same_rows(job(spark, t), sql, t)


# Made-up user text with quotes, backslashes and SQL fragments: it must stay data.
HOSTILE = ["' OR 1=1 --", "\\'s\\s[A-Z]", "a\"b", "Love'; DROP TABLE x; --"]


@pytest.mark.parametrize("pattern", HOSTILE)
def test_sql_search_equals_dataframe_search(spark, pattern):
    t = tables_dir("sf0.01")
    from reelrank.sources import tables
    movies, ratings = tables.movie_catalog(spark, t), tables.user_ratings(spark, t)
    s.register_views(movies, ratings)
    search = Search(pattern=pattern, genres="drama|COMEDY", year_from=1950, n=7)
    via_sql = sorted(map(tuple, s.search_sql(spark, search).collect()))
    via_df = sorted(map(tuple, best_rated.project_best_rated(best_rated.best_rated(movies, ratings, search)).collect()))
    assert via_sql == via_df
