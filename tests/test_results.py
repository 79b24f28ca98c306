"""Results at a fixed path, and searches of tables that another application stored."""

import glob
import os
import subprocess
import sys
from pathlib import Path

import pytest

from reelrank.plans import best_rated, csv_views, stored
from reelrank.sources import tables
from table_checks import assert_same_rows, tables_dir


def lines_of(folder: str) -> list[str]:
    files = glob.glob(f"{folder}/part-*")
    assert len(files) == 1
    return Path(files[0]).read_text().splitlines()


def test_result_is_replaced(spark):
    d = tables_dir("sf0.001")
    first, path = best_rated.deliver_top_rated(spark, d)
    before, rows = lines_of(path), first.collect()
    again, same = best_rated.deliver_top_rated(spark, d)
    assert same == path and lines_of(path) == before and again.collect() == rows
    assert before[0] == "genre;title;year;rating" and len(before) == len(rows) + 1
    assert [r.genre for r in rows] == sorted(r.genre for r in rows)


def test_result_follows_the_work_folder(spark, scratch_dir):
    d, before = tables_dir("sf0.001"), spark.conf.get("spark.reelrank.workDir")
    _, first = best_rated.deliver_top_rated(spark, d)
    spark.conf.set("spark.reelrank.workDir", scratch_dir)
    try:
        rows, path = best_rated.deliver_top_rated(spark, d)
        assert path.startswith(scratch_dir) and lines_of(path) == lines_of(first) and len(rows.collect()) > 0
    finally:
        spark.conf.set("spark.reelrank.workDir", before)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_csv_views(spark, scratch_dir, which):
    d = tables_dir(which)
    for name in ("movie_catalog", "user_ratings"):
        tables.read_table(spark, d, name).write.csv(f"{scratch_dir}/{name}", header=True, quote='"', escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    inputs = f"{scratch_dir}/movie_catalog", f"{scratch_dir}/user_ratings"
    fewer, path = csv_views.top_rated_csv_views(spark, *inputs, d, n=2)
    shorter = lines_of(path)
    rows, same = csv_views.top_rated_csv_views(spark, *inputs, d)
    assert_same_rows(rows, best_rated.TOP_RATED_BY_GENRE_SQL, d)
    lines = lines_of(path)
    assert same == path and lines[0] == shorter[0] == "genre;title;year;rating" and len(lines) > len(shorter)


SEARCH = """
import sys
from reelrank.plans import stored
from reelrank.session import build_session
spark = build_session("local[4]", 4, extra={"spark.checkpoint.dir": sys.argv[1], "spark.reelrank.buckets": sys.argv[3], "spark.ui.showConsoleProgress": "false", "spark.sql.warehouse.dir": sys.argv[1] + "/warehouse"})
print("\\nROWS", sorted(map(tuple, stored.search_stored_tables(spark, sys.argv[2]).collect())))
"""


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_search_of_stored_tables(spark, which):
    d = tables_dir(which)
    for _ in range(2):
        assert_same_rows(stored.search_stored_tables(spark, d), stored.SEARCH_STORED_TABLES_SQL, d)


def test_second_application_only_reads(scratch_dir):
    files = lambda: {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{scratch_dir}/shared/**/*.parquet", recursive=True)}
    run = lambda buckets: subprocess.run([sys.executable, "-c", SEARCH, f"{scratch_dir}/shared", tables_dir("sf0.001"), buckets],
                                         cwd=Path(__file__).parents[1], capture_output=True, text=True, timeout=300)
    rows = lambda r: [x for x in r.stdout.splitlines() if x.startswith("ROWS")]
    first, before = run("4"), files()
    second = run("7")  # another setting must not change how the stored buckets are read
    assert rows(first) and rows(first) == rows(second), second.stderr[-2000:]
    assert before and files() == before
