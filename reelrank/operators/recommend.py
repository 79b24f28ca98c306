"""Recommend unseen films per user from the rating-offset model.

The offset model predicts ``mu + b_u + b_m``; for one user ``b_u`` is constant, so
the user's unseen films rank in the global order of ``b_m`` (ties by film id).  With
``s_1 < s_2 < ...`` the global ranks of the films a user has seen, the k-th unseen
rank is ``k + #{j : s_j - j < k}``: ``s_j - j`` counts the unseen films ranked
before ``s_j``.  So the top ``n`` unseen films need only each seen film's position
``j`` among the user's seen films (numbered without sending a user to one task)
and a fan-out of at most ``n`` rows per seen film; no candidates are capped and no
user is paired with the whole catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.ranking import rank_within_groups

#: Films up to this number are sent to every task.
SMALL = 200_000


def global_film_ranks(films: DataFrame, movie_biases: DataFrame) -> DataFrame:
    """``movie_id, movie_bias, grank``: catalog films ranked by offset desc, then id."""
    scored = films.join(movie_biases.select("movie_id", "movie_bias"), "movie_id", "left").select(
        "movie_id", F.coalesce("movie_bias", F.lit(0.0)).alias("movie_bias"))
    ranked = rank_within_groups(scored, [], (("movie_bias", "desc"), ("movie_id", "asc")), "grank")
    return ranked.select("movie_id", "movie_bias", F.col("grank").cast("long").alias("grank"))


def seen_near_the_top(ratings: DataFrame, ranks: DataFrame, n: int) -> DataFrame:
    """``user_id, movie_id, grank``: the seen films that can have fewer than ``n`` unseen ones before them.

    Such a film ranks below ``n`` plus the number of films that its user has seen, so no film from
    ``n`` plus the most ratings of any user on is needed.
    """
    most = ratings.groupBy("user_id").count().agg(F.max("count")).first()[0] or 0
    top = ranks.where(F.col("grank") < n + most).select("movie_id", "grank")
    return ratings.select("user_id", "movie_id").join(F.broadcast(top) if most < SMALL else top, "movie_id").distinct()


def recommend_unseen(ratings: DataFrame, films: DataFrame, mu: float, movie_biases: DataFrame,
                     user_biases: DataFrame, n: int = 10) -> DataFrame:
    """``user_id, rank, movie_id, predicted`` for the ``n`` best unseen films of every rater."""
    ranks = global_film_ranks(films.select("movie_id").distinct(), movie_biases)
    total = ranks.agg(F.max("grank")).first()[0] or 0
    seen = seen_near_the_top(ratings, ranks, n)
    positioned = rank_within_groups(seen, ["user_id"], (("grank", "asc"),), "j")
    before = positioned.select("user_id", (F.col("grank") - F.col("j")).alias("d")).where(F.col("d") < n)
    # A seen film with d unseen films before it shifts every unseen ordinal k > d by one.
    shifts = (before.select("user_id", F.explode(F.sequence(F.col("d") + 1, F.lit(n))).alias("k"))
              .groupBy("user_id", "k").agg(F.count(F.lit(1)).alias("shift")))
    users = ratings.select("user_id").distinct()
    ordinals = users.select("user_id", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("k"))
    placed = (ordinals.join(shifts, ["user_id", "k"], "left")
              .select("user_id", "k", (F.col("k") + F.coalesce("shift", F.lit(0))).alias("grank"))
              .where(F.col("grank") <= total))
    chosen = placed.join(ranks, "grank").join(user_biases, "user_id", "left")
    predicted = F.lit(mu) + F.col("movie_bias") + F.coalesce("user_bias", F.lit(0.0))
    return chosen.select("user_id", F.col("k").cast("int").alias("rank"), "movie_id", predicted.alias("predicted"))
