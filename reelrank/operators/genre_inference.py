"""Suggest genres for films without tags, from their raters and their title words.

Two signals, each learned from the tagged films:

* raters: every user gets a genre profile, the genre shares of the tagged films they
  liked (rated at least ``liked_from``); a film's rater score for a genre is the
  mean profile share over its raters;
* title words: every word gets genre shares from the tagged titles that hold it; a
  film's title score is the mean share over its known words.

A genre's suggestion score is its prior share among tagged films times the lift of
each signal over that prior, each lift shrunk toward 1 by how much evidence stands
behind it (the film's number of raters or title words), so thin or noisy evidence
leaves the prior in charge.  Everything is joins and aggregations on user, word or
film keys; a rating or a word fans out to at most one row per genre of a profile,
never to pairs of films.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.titles import genre_tokens, is_untagged

# Pseudo-counts that shrink each signal's lift toward 1 (no information).
RATER_SHRINK = 100.0
TITLE_SHRINK = 20.0
LIKED_FROM = 3.5
SUGGESTIONS = 3


def title_words(title_year: str | Column = "title_year") -> Column:
    """Distinct lower-case words of a title field, without the parenthesized year."""
    t = F.col(title_year) if isinstance(title_year, str) else title_year
    text = F.lower(F.regexp_replace(t, r"\([0-9]+\)", " "))
    return F.array_distinct(F.filter(F.split(text, r"(?U)[^\p{L}\p{N}]+"), lambda w: F.length(w) >= 1))


def tagged_genres(catalog: DataFrame) -> DataFrame:
    """``movie_id, genre, weight``: each tagged film's genres, weights summing to 1 per film."""
    tokens = (catalog.where(~is_untagged("genres")).select("movie_id", F.explode(genre_tokens("genres")).alias("genre"))
              .distinct())
    per_film = Window.partitionBy("movie_id")
    return tokens.withColumn("weight", 1.0 / F.count(F.lit(1)).over(per_film))


def rater_scores(ratings: DataFrame, known: DataFrame, targets: DataFrame, liked_from: float = LIKED_FROM) -> DataFrame:
    """``movie_id, genre, rater_score`` for target films from their raters' genre profiles."""
    usable = ratings.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
    liked = usable.where(F.col("rating") >= liked_from).select("user_id", "movie_id")
    profile = (liked.join(known, "movie_id").groupBy("user_id", "genre").agg(F.sum("weight").alias("w")))
    profile = profile.withColumn("share", F.col("w") / F.sum("w").over(Window.partitionBy("user_id")))
    raters = usable.join(targets.select("movie_id"), "movie_id").select("movie_id", "user_id").distinct()
    counts = raters.groupBy("movie_id").agg(F.count(F.lit(1)).alias("raters"))
    summed = raters.join(profile.select("user_id", "genre", "share"), "user_id").groupBy("movie_id", "genre").agg(
        F.sum("share").alias("_s"))
    return summed.join(counts, "movie_id").select(
        "movie_id", "genre", (F.col("_s") / F.col("raters")).alias("rater_score"), "raters")


def title_scores(catalog: DataFrame, known: DataFrame, targets: DataFrame) -> DataFrame:
    """``movie_id, genre, title_score`` for target films from genre shares of their title words."""
    known_titles = catalog.join(known.select("movie_id").distinct(), "movie_id", "left_semi").select(
        "movie_id", "title_year").dropDuplicates(["movie_id"])
    words = known_titles.select("movie_id", F.explode(title_words("title_year")).alias("word"))
    word_genre = words.join(known, "movie_id").groupBy("word", "genre").agg(F.sum("weight").alias("w"))
    word_genre = word_genre.withColumn("share", F.col("w") / F.sum("w").over(Window.partitionBy("word")))
    target_words = targets.select("movie_id", F.explode(title_words("title_year")).alias("word")).distinct()
    hits = target_words.join(word_genre.select("word", "genre", "share"), "word")
    counts = hits.select("movie_id", "word").distinct().groupBy("movie_id").agg(F.count(F.lit(1)).alias("words"))
    summed = hits.groupBy("movie_id", "genre").agg(F.sum("share").alias("_s"))
    return summed.join(counts, "movie_id").select(
        "movie_id", "genre", (F.col("_s") / F.col("words")).alias("title_score"), "words")


def genre_prior(known: DataFrame) -> DataFrame:
    """``genre, prior``: each genre's share among the known films."""
    totals = known.groupBy("genre").agg(F.sum("weight").alias("w"))
    return totals.select("genre", (F.col("w") / F.sum("w").over(Window.partitionBy())).alias("prior"))


def shrunk_lift(score: Column, prior: Column, evidence: Column, shrink: float) -> Column:
    """``score / prior`` pulled toward 1 with ``shrink`` pseudo-observations; 1 without evidence.

    Where there is evidence, a missing score means that none of it supports the genre: it counts as 0.
    """
    n = F.coalesce(evidence, F.lit(0)).cast("double")
    lift = F.coalesce(score / prior, F.lit(0.0))
    return (n * lift + F.lit(shrink)) / (n + F.lit(shrink))


def suggest_genres(catalog: DataFrame, ratings: DataFrame, targets: DataFrame, known: DataFrame,
                   top: int = SUGGESTIONS) -> DataFrame:
    """``movie_id, title_year, suggestions`` (best first) for each target film.

    ``targets`` holds ``movie_id, title_year``; ``known`` the ``movie_id, genre, weight``
    of the films to learn from.  Every genre is scored for every target, so a film without
    raters and known words gets the most common genres.
    """
    # One row per genre reaches Spark's driver.
    priors = [F.struct(F.lit(r["genre"]).alias("genre"), F.lit(r["prior"]).alias("prior")) for r in genre_prior(known).collect()]
    scored = targets.select("movie_id", F.inline(F.array(*priors).cast("array<struct<genre:string,prior:double>>")))
    evidence = rater_scores(ratings, known, targets).join(
        title_scores(catalog, known, targets), ["movie_id", "genre"], "full")
    raters = evidence.groupBy("movie_id").agg(F.max("raters").alias("_n_r"), F.max("words").alias("_n_t"))
    joined = scored.join(raters, "movie_id", "left").join(evidence, ["movie_id", "genre"], "left")
    prior = F.col("prior")
    score = (prior * shrunk_lift(F.col("rater_score"), prior, F.col("_n_r"), RATER_SHRINK)
             * shrunk_lift(F.col("title_score"), prior, F.col("_n_t"), TITLE_SHRINK))
    scores = joined.select("movie_id", "genre", score.alias("score"))
    ranked = scores.withColumn("rank", F.row_number().over(
        Window.partitionBy("movie_id").orderBy(F.desc("score"), F.asc("genre")))).where(F.col("rank") <= top)
    lists = ranked.groupBy("movie_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "genre", "score"))).alias("_s"))
    return targets.join(lists, "movie_id", "left").select(
        "movie_id", "title_year",
        F.coalesce(F.transform("_s", lambda x: F.struct(x["genre"].alias("genre"), x["score"].alias("score"))),
                   F.array().cast("array<struct<genre:string,score:double>>")).alias("suggestions"))
