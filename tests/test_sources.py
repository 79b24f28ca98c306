"""Round trips of the file sources and sinks, and the law of mergeable rating state."""

import glob
import os

from pyspark.sql import functions as F

from table_checks import normalized_rows, tables_dir
from reelrank.operators.ratings import merge_sums, rating_sums
from reelrank.schemas import BEST_RATED, MOVIE_CATALOG
from reelrank.sources import files, tables


def test_csv_writer_round_trip_keeps_quotes_and_separators(spark, scratch_dir):
    # Made-up titles holding the separator, commas and quotes.
    rows = [("Drama", 'A "Quiet"; Hill', 2010, 3.3333), ("Action", "Harbor, The", 2001, 4.5),
            ("Comedy", "Plain", 1988, 2.0)]
    df = spark.createDataFrame(rows, BEST_RATED)
    path = files.write_csv(df, os.path.join(scratch_dir, "out"))
    back = files.scan_csv(spark, path, BEST_RATED, sep=";")
    assert normalized_rows(back.collect()) == normalized_rows(rows)


def test_csv_view_reads_headed_quoted_files(spark, scratch_dir):
    path = os.path.join(scratch_dir, "movies.csv")
    # A made-up catalog file for the test.
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write('movie_id,title_year,genres\r\n1,"Harbor, The (2001)",Action\r\n2,"A ""Quiet"" Hill (2010)",Drama\r\n')
    files.csv_view(spark, "landed_movies_view", path, MOVIE_CATALOG)
    got = sorted(tuple(r) for r in spark.sql("SELECT * FROM landed_movies_view").collect())
    assert got == [(1, "Harbor, The (2001)", "Action"), (2, 'A "Quiet" Hill (2010)', "Drama")]


def test_sorted_parts_have_one_header_in_order(spark, scratch_dir):
    # Made-up result rows for the test.
    rows = [(f"G{i % 3}", f"T{i:03d}", 1990 + i % 7, float(i % 5)) for i in range(200)]
    df = spark.createDataFrame(rows, BEST_RATED).repartition(5)
    out = os.path.join(scratch_dir, "parts")
    files.write_sorted_lines(df, out, ["genre", "title", "year", "rating"],
                             [("genre", "asc"), ("rating", "desc"), ("title", "asc")])
    lines = []
    for part in sorted(glob.glob(os.path.join(out, "part-*"))):
        with open(part, encoding="utf-8") as f:
            lines += f.read().splitlines()
    assert lines[0] == "genre;title;year;rating"
    assert lines.count("genre;title;year;rating") == 1
    body = [line.split(";") for line in lines[1:]]
    assert len(body) == 200
    keys = [(g, -float(r), t) for g, t, _, r in body]
    assert keys == sorted(keys)


def test_rating_state_of_a_union_is_the_sum_of_states(spark):
    ratings = tables.user_ratings(spark, tables_dir("odd"))
    left = ratings.where(F.col("user_id") % 2 == 0)
    right = ratings.where(F.col("user_id") % 2 == 1)
    merged = merge_sums(rating_sums(left), rating_sums(right))
    whole = rating_sums(ratings)
    assert normalized_rows(merged.collect()) == normalized_rows(whole.collect())
