"""Suggest genres with learned weights for what raters and title words say.

:mod:`reelrank.operators.genre_inference` gives each film and genre a prior, the taste of the
film's raters and the genres of its title words.  Here a logistic regression learns how much each of
them counts: a part of the tagged films is set aside, gets signals from the other tagged films, and
its true genres are what the weights are fitted to.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.genre_inference import genre_prior, rater_scores, shrunk_lift, title_scores
from reelrank.operators.ranking import top_n_per_group
from reelrank.session import reliable_checkpoint

#: Pseudo-counts that only keep the logarithms finite; the weights decide how much evidence is needed.
RATER_SHRINK, TITLE_SHRINK = 1.0, 0.3
#: Of so many tagged films two give the weights, the others the signals.
FOLDS = 7
SIGNALS = ["prior_signal", "rater_signal", "title_signal", "many_raters_signal"]


def genre_signals(catalog: DataFrame, ratings: DataFrame, targets: DataFrame, known: DataFrame) -> DataFrame:
    """``movie_id, genre`` and the ``SIGNALS`` for every target film and every genre of the ``known`` films."""
    # One row per genre reaches Spark's driver.
    priors = [F.struct(F.lit(r["genre"]).alias("genre"), F.lit(r["prior"]).alias("prior")) for r in genre_prior(known).collect()]
    every = targets.select("movie_id", F.inline(F.array(*priors).cast("array<struct<genre:string,prior:double>>")))
    found = rater_scores(ratings, known, targets).join(title_scores(catalog, known, targets), ["movie_id", "genre"], "full")
    evidence = found.groupBy("movie_id").agg(F.max("raters").alias("n_raters"), F.max("words").alias("n_words"))
    joined = every.join(evidence, "movie_id", "left").join(found, ["movie_id", "genre"], "left")
    raters = F.log(shrunk_lift(F.col("rater_score"), F.col("prior"), F.col("n_raters"), RATER_SHRINK))
    titles = F.log(shrunk_lift(F.col("title_score"), F.col("prior"), F.col("n_words"), TITLE_SHRINK))
    values = [F.log("prior"), raters, titles, raters * F.log1p(F.coalesce("n_raters", F.lit(0)))]
    return joined.select("movie_id", "genre", *[v.alias(name) for v, name in zip(values, SIGNALS)])


def fit_weights(catalog: DataFrame, ratings: DataFrame, known: DataFrame) -> PipelineModel:
    """Learn from the ``known`` films (``movie_id, genre, weight``) how much each signal counts."""
    aside = known.select("movie_id").distinct().where(F.pmod(F.xxhash64("movie_id"), F.lit(FOLDS)) < 2)
    targets = catalog.join(aside, "movie_id", "left_semi").select("movie_id", "title_year").dropDuplicates(["movie_id"])
    signals = genre_signals(catalog, ratings, targets, known.join(aside, "movie_id", "left_anti"))
    labelled = signals.join(known.select("movie_id", "genre", F.lit(1.0).alias("label")), ["movie_id", "genre"], "left").fillna(0.0, ["label"])
    return Pipeline(stages=[VectorAssembler(inputCols=SIGNALS, outputCol="signals"), LogisticRegression(featuresCol="signals")]).fit(reliable_checkpoint(labelled))


def suggest(catalog: DataFrame, ratings: DataFrame, targets: DataFrame, known: DataFrame, n: int = 3) -> DataFrame:
    """``movie_id, rank, genre, probability``: the n likeliest genres of each target film (``movie_id, title_year``)."""
    scored = fit_weights(catalog, ratings, known).transform(genre_signals(catalog, ratings, targets, known))
    likely = scored.select("movie_id", "genre", vector_to_array("probability")[1].alias("probability"))
    return top_n_per_group(likely, ["movie_id"], (("probability", "desc"), ("genre", "asc")), n).select("movie_id", "rank", "genre", "probability")
