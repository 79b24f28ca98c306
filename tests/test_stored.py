import pytest

from table_checks import assert_same_rows, normalized_rows, tables_dir
from reelrank.plans import catalog, deliveries, stored

CASES = [
    (stored.load_landing_tables, stored.LOAD_LANDING_TABLES_SQL),
    (stored.materialize_clean_tables, stored.MATERIALIZE_CLEAN_TABLES_SQL),
    (stored.top_rated_from_tables, stored.TOP_RATED_FROM_TABLES_SQL),
    (deliveries.top_rated_files, deliveries.TOP_RATED_FILES_SQL),
    (deliveries.merge_new_movies, deliveries.MERGE_NEW_MOVIES_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_result_sql(spark, job, sql, which):
    t = tables_dir(which)
    assert_same_rows(job(spark, t), sql, t)


def test_reload_changes_nothing(spark):
    t = tables_dir("sf0.001")
    first = normalized_rows(stored.top_rated_from_tables(spark, t).collect())
    counts = normalized_rows(stored.materialize_clean_tables(spark, t).collect())
    assert normalized_rows(stored.top_rated_from_tables(spark, t).collect()) == first
    assert normalized_rows(stored.materialize_clean_tables(spark, t).collect()) == counts


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_surrogate_keys_unique_and_rows_kept(spark, which):
    t = tables_dir(which)
    keyed = stored.assign_surrogate_keys(spark, t)
    rows = keyed.collect()
    ids = [r.id for r in rows]
    assert None not in ids and len(set(ids)) == len(ids)
    plain = normalized_rows([(r.movie_id, r.title, r.year, r.genre) for r in rows])
    assert plain == normalized_rows(catalog.clean_movies(spark, t).collect())


def test_stored_search_prunes_genres_and_reads_buckets(spark):
    import contextlib
    import io

    from reelrank.operators.search import Search
    from reelrank.sources.store import store_for
    from reelrank.sources import tables
    t = tables_dir("sf0.001")
    database = store_for(t, "reelrank_layout")
    stored.create_tables(spark, database)
    stored.load_landing(spark, database, tables.movie_catalog(spark, t), tables.user_ratings(spark, t))
    stored.materialize_clean(spark, database)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        buffer = io.StringIO()
        with contextlib.redirect_stdout(buffer):
            stored.search_stored(spark, database, Search(genres="drama|comedy", n=5)).explain("formatted")
        plan = buffer.getvalue()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert plan.count("Bucketed: true") == 2
    assert "SortMergeJoin" in plan
    assert any("PartitionFilters" in line and "genre" in line for line in plan.splitlines())
