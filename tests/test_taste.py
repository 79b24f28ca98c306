"""Recommendations and genre suggestions on what was held out."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelrank.operators.genre_inference import tagged_genres
from reelrank.operators.learned_genres import suggest
from reelrank.operators.taste import recommend
from reelrank.plans import club
from reelrank.session import reliable_checkpoint
from reelrank.sources import tables
from table_checks import tables_dir


def test_recommendations_beat_the_most_popular_films(spark):
    ratings = tables.club_ratings(spark, tables_dir("sf0.1"))
    likes = club.club_likes(ratings)
    place = F.row_number().over(Window.partitionBy("person").orderBy(F.xxhash64("person", "item")))  # another film for each person
    held = reliable_checkpoint(likes.withColumn("place", place).where("place = 1").select("person", "item"))
    rest = reliable_checkpoint(likes.join(held, ["person", "item"], "left_anti"))
    seen = ratings.selectExpr("member_id AS person", "film_id AS item").distinct().join(held, ["person", "item"], "left_anti")
    hits = recommend(rest, seen).join(held, ["person", "item"]).count()
    popular = [r["item"] for r in rest.groupBy("item").count().orderBy(F.desc("count"), "item").limit(500).collect()]
    known = {r["person"]: set(r["items"]) for r in seen.groupBy("person").agg(F.collect_set("item").alias("items")).collect()}
    wanted = {r["person"]: r["item"] for r in held.collect()}
    by_popularity = sum(item in [i for i in popular if i not in known[person]][:10] for person, item in wanted.items())
    assert hits > by_popularity > 0


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_recommendations_are_unseen(spark, which):
    d = tables_dir(which)
    found = reliable_checkpoint(club.recommend_club_films(spark, d))
    assert found.join(tables.club_ratings(spark, d), ["member_id", "film_id"], "left_semi").isEmpty()
    assert found.groupBy("member_id").agg(F.count("*").alias("n"), F.countDistinct("film_id").alias("d"), F.max("rank").alias("r")).where("n > 10 OR n <> d OR n <> r").isEmpty()
    assert not found.isEmpty()


def test_learned_genres_beat_the_most_common_genre(spark):
    d = tables_dir("sf0.1")
    films = tables.club_films(spark, d).withColumnRenamed("film_id", "movie_id")
    ratings = tables.club_ratings(spark, d).selectExpr("member_id AS user_id", "film_id AS movie_id", "rating")
    tagged = reliable_checkpoint(tagged_genres(films))
    held = tagged.select("movie_id").distinct().where(F.pmod(F.xxhash64("movie_id", F.lit(1)), F.lit(5)) == 0)
    targets = reliable_checkpoint(films.join(held, "movie_id", "left_semi").select("movie_id", "title_year"))
    found = suggest(films, ratings, targets, tagged.join(held, "movie_id", "left_anti"), 1)
    hits = found.join(tagged, ["movie_id", "genre"]).count()
    common = tagged.join(held, "movie_id").groupBy("genre").count().agg(F.max("count")).first()[0]
    assert hits > 0.8 * targets.count() > 2 * common


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_every_untagged_film_gets_genres(spark, which):
    d = tables_dir(which)
    untagged = tables.club_films(spark, d).where("genres IS NULL OR genres = '(no genres listed)'").select("film_id").distinct().count()
    assert club.suggest_club_genres(spark, d).count() == 3 * untagged > 0


def test_scores_are_added_up_where_a_person_is(spark):
    # Two made-up people like films 1 and 2, one of them film 3 too.
    likes = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (2, 2), (2, 3)], "person long, item long")
    found = recommend(likes, likes)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(person#\d+L?, item#", plan)
    assert [(r.person, r["rank"], r.item) for r in found.collect()] == [(1, 1, 3)]
