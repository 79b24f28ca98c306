"""Hand-written catalog and rating files through the file-to-file jobs."""

import glob
import os

import pytest

from reelrank.operators.search import Search
from reelrank.plans import files

# Made-up catalog and rating files for the test, one edge case per row or two.
MOVIES = """movie_id,title_year,genres
1,Amber Road (1995),Action|Comedy
2,"Harbor, The (2001)",Action
3,Night; Day (2001),Action|Drama
4,"A ""Quiet"" Hill (2010)",Drama
5,Été Bleu (Blue Summer) (2010),Drama
6,"Padded (1988) ",Comedy|
7,Tight(1999),Sci-Fi
8,Remake (1949) (2005),Sci-Fi
9,No Year,Action
10,Series (2006-2007),Drama
11,Cut (1979) redux,Drama
12,Untagged (2015),(no genres listed)
13,Unrated (2020),Action
14,Zero (2000),Comedy
15,Amber Road (1995),Action
16,Chorus (1965),Musical
17,Gig (1970),Music
18,short row
19,Long Row (2000),Action,extra
"""

RATINGS = """user_id,movie_id,rating,rated_at
1,1,4.0,1000
2,1,5.0,1001
1,2,4.5,1002
1,3,4.5,1003
1,4,3.0,1004
2,4,3.0,1005
3,4,4.0,1006
1,5,3.5,1007
2,5,3.5,1008
3,5,3.0,1009
1,6,2.0,1010
1,7,1.5,1011
1,8,2.5,1012
1,9,5.0,1013
1,10,5.0,1014
1,11,5.0,1015
1,12,5.0,1016
1,14,0.0,1017
1,15,4.5,1018
1,16,4.0,1019
1,17,4.0,1020
1,19,5.0,1021
1,99,5.0,1022
2,6,oops,1023
3,6,5.0
"""

BEST = """genre;title;year;rating
Action;Harbor, The;2001;4.5
Action;"Night; Day";2001;4.5
Action;Amber Road;1995;4.5
Action;Amber Road;1995;4.5
Comedy;Amber Road;1995;4.5
Comedy;Padded;1988;2.0
Comedy;Zero;2000;0.0
Drama;"Night; Day";2001;4.5
Drama;"A ""Quiet"" Hill";2010;3.3333
Drama;Été Bleu (Blue Summer);2010;3.3333
Music;Gig;1970;4.0
Musical;Chorus;1965;4.0
Sci-Fi;Remake (1949);2005;2.5
Sci-Fi;Tight;1999;1.5
"""

NEWEST_ONE = """genre;title;year
Action;Unrated;2020
Comedy;Zero;2000
Drama;"A ""Quiet"" Hill";2010
Music;Gig;1970
Musical;Chorus;1965
Sci-Fi;Remake (1949);2005
"""


def write(folder, name, text, newline):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text.replace("\n", newline))
    return path


def single_output(folder):
    parts = [p for p in glob.glob(os.path.join(folder, "part-*")) if os.path.getsize(p) > 0]
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as f:
        return f.read()


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_best_rated_file(spark, scratch_dir, newline):
    movies = write(scratch_dir, "movies.csv", MOVIES, newline)
    ratings = write(scratch_dir, "ratings.csv", RATINGS, newline)
    out = os.path.join(scratch_dir, "best")
    files.top_rated_csv(spark, movies, ratings, out, Search())
    assert single_output(out) == BEST


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_newest_file(spark, scratch_dir, newline):
    movies = write(scratch_dir, "movies.csv", MOVIES, newline)
    out = os.path.join(scratch_dir, "newest")
    files.newest_csv(spark, movies, out, Search(n=1))
    assert single_output(out) == NEWEST_ONE


def test_whole_ranking_is_written_by_several_tasks(spark, scratch_dir):
    movies = write(scratch_dir, "movies.csv", MOVIES, "\n")
    ratings = write(scratch_dir, "ratings.csv", RATINGS, "\n")
    out = os.path.join(scratch_dir, "best")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # the made-up files are small
    try:
        files.top_rated_csv(spark, movies, ratings, out, Search())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    parts = [open(p, encoding="utf-8").read() for p in sorted(glob.glob(os.path.join(out, "part-*")))]
    assert "".join(parts) == BEST and sum(map(bool, parts)) > 1


def test_rounding_is_half_up_without_double_rounding(spark):
    from pyspark.sql import Row

    from reelrank.operators.ratings import movie_means
    # Made-up ratings whose means sit on a rounding half and near a double-rounding trap.
    rows = ([Row(movie_id=1, rating=3.0)] * 31 + [Row(movie_id=1, rating=4.0)]
            + [Row(movie_id=2, rating=3.0)] * 10_000 + [Row(movie_id=2, rating=3.5)])
    df = spark.createDataFrame(rows, "movie_id bigint, rating double").selectExpr(
        "movie_id", "CAST(rating AS DECIMAL(5,2)) AS rating")
    got = {r.movie_id: r.rating for r in movie_means(df).collect()}
    assert got == {1: 3.0313, 2: 3.0}


def test_accent_insensitive_order(spark):
    from reelrank.operators.ranking import top_n_per_group
    from reelrank.plans.best_rated import accent_insensitive_order
    # Made-up titles that tie on rating and year.
    rows = [(1, "Zed", 2000, "Drama", 4.0), (2, "été", 2000, "Drama", 4.0), (3, "Ete", 2000, "Drama", 4.0),
            (4, "apple", 2000, "Drama", 4.0)]
    df = spark.createDataFrame(rows, "movie_id bigint, title string, year int, genre string, rating double")
    ranked = top_n_per_group(df, ["genre"], accent_insensitive_order(), 10).orderBy("rank")
    assert [r.title for r in ranked.collect()] == ["apple", "Ete", "été", "Zed"]


def test_titles_with_line_breaks_survive_delivery(spark, scratch_dir):
    from reelrank.schemas import BEST_RATED
    from reelrank.sources.files import deliver_single_file
    # Made-up titles holding line breaks, quotes and separators.
    rows = [("Drama", "Two\nLines", 2001, 4.5), ("Drama", 'A "Quiet";\r\nHill', 2000, 4.0), ("Action", "Plain", 1999, 3.0)]
    df = spark.createDataFrame(rows, BEST_RATED)
    got = deliver_single_file(df, os.path.join(scratch_dir, "out"), ["genre", "title", "year", "rating"],
                              [("genre", "asc"), ("title", "asc")], BEST_RATED)
    assert sorted(map(tuple, got.collect())) == sorted(rows)
