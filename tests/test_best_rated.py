import pytest

from table_checks import assert_same_rows, tables_dir
from reelrank.plans import best_rated as b

CASES = [
    (b.top_rated_by_genre, b.TOP_RATED_BY_GENRE_SQL),
    (b.top_rated_by_genre_all, b.TOP_RATED_BY_GENRE_ALL_SQL),
    (b.top_rated_search, b.TOP_RATED_SEARCH_SQL),
    (b.top_rated_genre_list, b.TOP_RATED_GENRE_LIST_SQL),
    (b.top_rated_genres_exact_case, b.TOP_RATED_GENRES_EXACT_CASE_SQL),
    (b.top_rated_genre_substring_ci, b.TOP_RATED_GENRE_SUBSTRING_CI_SQL),
    (b.top_rated_genre_substring, b.TOP_RATED_GENRE_SUBSTRING_SQL),
    (b.top_rated_title_literal, b.TOP_RATED_TITLE_LITERAL_SQL),
    (b.top_rated_year_range, b.TOP_RATED_YEAR_RANGE_SQL),
    (b.top_rated_nonzero, b.TOP_RATED_NONZERO_SQL),
    (b.top_rated_unrounded_order, b.TOP_RATED_UNROUNDED_ORDER_SQL),
    (b.top_rated_by_genre_decade, b.TOP_RATED_BY_GENRE_DECADE_SQL),
    (b.rank_all_in_genre, b.RANK_ALL_IN_GENRE_SQL),
    (b.count_matches, b.COUNT_MATCHES_SQL),
    (b.newest_by_genre, b.NEWEST_BY_GENRE_SQL),
    (b.newest_by_genre_search, b.NEWEST_BY_GENRE_SEARCH_SQL),
    (b.genre_top_lists, b.GENRE_TOP_LISTS_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql(spark, job, sql, which):
    d = tables_dir(which)
    assert_same_rows(job(spark, d), sql, d)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_preview_is_ordered(spark, which):
    d = tables_dir(which)
    assert_same_rows(b.preview_top_rows(spark, d), b.PREVIEW_TOP_ROWS_SQL, d, ordered=True)


def test_result_sorted_by_genre_then_rank(spark):
    d = tables_dir("sf0.01")
    got = [tuple(r) for r in b.top_rated_by_genre(spark, d).collect()]
    keys = [(g, -r, -y, t) for g, t, y, r in got]
    assert keys == sorted(keys)


def test_search_parameter_semantics(spark):
    from reelrank.operators.search import Search
    from reelrank.sources import tables
    with pytest.raises(ValueError):
        Search(n=-1)
    d = tables_dir("sf0.001")
    movies, ratings = tables.movie_catalog(spark, d), tables.user_ratings(spark, d)
    assert b.best_rated(movies, ratings, Search(n=0)).count() == 0
    everything = b.best_rated(movies, ratings, Search(n=None)).count()
    assert b.best_rated(movies, ratings, Search(year_from=0)).count() == everything
    assert b.best_rated(movies, ratings, Search(year_to=0)).count() == 0
    assert b.best_rated(movies, ratings, Search(genres="|")).count() == 0
