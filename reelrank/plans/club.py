"""Jobs over a film club's own films and ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.functions.titles import is_untagged
from reelrank.operators.genre_inference import tagged_genres
from reelrank.operators.learned_genres import suggest
from reelrank.operators.similar import most_similar
from reelrank.operators.taste import recommend
from reelrank.sources import tables

#: Stars from which on a member likes a film.
LIKED = 4.0


def club_likes(ratings: DataFrame) -> DataFrame:
    """``person, item`` for each member and film that they like."""
    return ratings.where(f"rating >= {LIKED}").selectExpr("member_id AS person", "film_id AS item").distinct()


def similar_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every film the ten most liked by the same members, as shown beside its page."""
    found = most_similar(club_likes(tables.club_ratings(spark, tables_dir)), 10)
    return found.toDF("film_id", "rank", "similar_film_id", "common", "similarity")


def recommend_club_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten films for each member that they have not rated, by what members with the same taste like."""
    ratings = tables.club_ratings(spark, tables_dir)
    seen = ratings.selectExpr("member_id AS person", "film_id AS item").distinct()
    return recommend(club_likes(ratings), seen).toDF("member_id", "rank", "film_id", "score")


def suggest_club_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three likeliest genres of each film without any, with weights learned from the tagged films."""
    films = tables.club_films(spark, tables_dir).withColumnRenamed("film_id", "movie_id")
    ratings = tables.club_ratings(spark, tables_dir).selectExpr("member_id AS user_id", "film_id AS movie_id", "rating")
    targets = films.where(is_untagged("genres")).select("movie_id", "title_year")
    return suggest(films, ratings, targets, tagged_genres(films)).withColumnRenamed("movie_id", "film_id")


SIMILAR_MOVIES_SQL = """
WITH likes AS (SELECT DISTINCT member_id, film_id FROM club_ratings WHERE rating >= 4),
liked AS (SELECT film_id, count(*) AS n FROM likes GROUP BY film_id),
pairs AS (SELECT x.film_id, y.film_id AS similar_film_id, count(*) AS common
          FROM likes x JOIN likes y ON x.member_id = y.member_id AND x.film_id <> y.film_id GROUP BY ALL)
SELECT film_id, CAST(row_number() OVER (PARTITION BY film_id ORDER BY common / (a.n + b.n - common) DESC, similar_film_id) AS INTEGER) AS rank,
       similar_film_id, common, common / (a.n + b.n - common) AS similarity
FROM pairs JOIN liked a USING (film_id) JOIN liked b ON b.film_id = similar_film_id
QUALIFY rank <= 10
"""
