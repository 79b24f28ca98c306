import pytest

from reelrank.plans import history
from reelrank.sources import store
from table_checks import assert_same_rows, normalized_rows, tables_dir


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_history_and_repeated_run(spark, which):
    d = tables_dir(which)
    for _ in range(2):  # the second run applies the same files again
        assert_same_rows(history.catalog_change_history(spark, d), history.CATALOG_CHANGE_HISTORY_SQL, d)


def test_late_file_and_stopped_run(spark):
    database = store.ensure_database(spark, "history_of_late_files")
    catalog = spark.createDataFrame([(1, "A (2000)", None), (1, "A (2000)", None), (2, "B (2001)", "Drama")], "movie_id long, title_year string, genres string")
    line = lambda file, no, text: (f"inbox/catalog/{file}.csv", no, text)
    early = [line("b", 1, "movieId,title,genres"), line("b", 2, "1,A (2000),"), line("b", 3, "2,B (2001),Comedy"), line("b", 4, "3,C (2002),Crime")]
    late = [line("a", 1, "1,A! (2000),"), line("a", 2, "2,B (2001),Comedy")]
    apply = lambda rows: history.apply_deliveries(spark, database, catalog, spark.createDataFrame(rows, "file_name string, line_no long, line string"))
    assert apply(early).count() == 4
    applied = store.qualified(database, "catalog_history_files")
    spark.sql(f"INSERT OVERWRITE {applied} SELECT 'none'")  # as if the run had stopped before its last step
    assert apply(early).count() == 4
    got = apply(early + late).select("movie_id", "version", "title_year", "genres", "file_name", "is_current").collect()
    a, b = "inbox/catalog/a.csv", "inbox/catalog/b.csv"
    assert normalized_rows(got) == normalized_rows([
        (1, 1, "A (2000)", None, None, False), (1, 2, "A! (2000)", "", a, False), (1, 3, "A (2000)", "", b, True),
        (2, 1, "B (2001)", "Drama", None, False), (2, 2, "B (2001)", "Comedy", a, True), (3, 1, "C (2002)", "Crime", b, True),
    ])
