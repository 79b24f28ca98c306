import pytest

from table_checks import assert_same_rows, tables_dir
from reelrank.plans import deliveries as d

CASES = [
    (d.parse_movie_lines, d.PARSE_MOVIE_LINES_SQL),
    (d.parse_rating_lines, d.PARSE_RATING_LINES_SQL),
    (d.quarantine_bad_lines, d.QUARANTINE_BAD_LINES_SQL),
    (d.incremental_file_load, d.INCREMENTAL_FILE_LOAD_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_result_sql(spark, job, sql, which):
    t = tables_dir(which)
    assert_same_rows(job(spark, t), sql, t)


def test_incremental_load_is_idempotent(spark):
    t = tables_dir("sf0.001")
    first = sorted(map(tuple, d.incremental_file_load(spark, t).collect()))
    again = sorted(map(tuple, d.incremental_file_load(spark, t).collect()))
    assert first == again and len(first) > 0


def test_later_delivery_adds_to_the_first(spark, scratch_dir):
    # Made-up deliveries, each with one good and one bad line.
    path = f"{scratch_dir}/landed_lines.parquet"
    for name in "ab":
        rows = [(f"inbox/ratings/{name}.csv", 1, "1,7,4.5,100"), (f"inbox/ratings/{name}.csv", 2, "1,7,oops,100")]
        spark.createDataFrame(rows, "file_name string, line_no bigint, line string").write.mode("append").parquet(path)
        loaded = d.incremental_file_load(spark, scratch_dir)
    assert sorted(r.file_name for r in loaded.collect()) == ["inbox/ratings/a.csv", "inbox/ratings/b.csv"]
    bad = spark.table(d.store.qualified(d.store_for(scratch_dir), "bad_rating_lines"))
    assert sorted((r.file_name, r.line_no) for r in bad.collect()) == [("inbox/ratings/a.csv", 2), ("inbox/ratings/b.csv", 2)]


def test_merge_takes_movies_that_the_catalog_gained(spark, scratch_dir):
    # Made-up catalog that grows between two runs, and one delivered movie.
    line = [("inbox/catalog/a.csv", 1, "3,Delivered (2001),Drama")]
    spark.createDataFrame(line, "file_name string, line_no bigint, line string").write.parquet(f"{scratch_dir}/landed_lines.parquet")
    for movie_id in (1, 2):
        row = [(movie_id, f"Film {movie_id} (2000)", "Drama")]
        spark.createDataFrame(row, "movie_id bigint, title_year string, genres string").write.mode("append").parquet(f"{scratch_dir}/movie_catalog.parquet")
        merged = d.merge_new_movies(spark, scratch_dir)
    assert sorted(r.movie_id for r in merged.collect()) == [1, 2, 3]
