"""Per-movie and per-user rating offsets from the global mean, by alternating damped averages.

With ``mu`` the mean of all ratings, one sweep sets for every movie
``b_m = sum(r - mu - b_u) / (movie_damping + n_m)`` over its ratings, then for every
user ``b_u = sum(r - mu - b_m) / (user_damping + n_u)`` with the new ``b_m``.

The part ``sum(r - mu)`` never changes, so it is added up once, and a sweep only adds up offsets.
Who rated what is stored twice before the sweeps, as lists by user and lists by movie.  A sweep
joins the offsets of one side with its lists, so it sorts users and movies but no ratings.  A heavy
rater or a hot movie has many lists of a bounded length, which lie in different tasks.

Users and movies are each dealt to a few groups, and the lists of one group of users and one group
of movies form a cell.  The lists stay where they are for all sweeps.  An offset is sent to each cell
of its group, and a cell sends back one sum for each user or movie, however many ratings it holds.
So what moves grows with users and movies, not with ratings or tasks.  Reliable checkpoints every
few sweeps keep the lineage short.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.session import reliable_checkpoint

#: Entries of a list, on average, from which on a user or movie gets more than one.
LIST = 50_000
#: Groups of users and of movies; each pair of groups is a cell, which one task reads.
GROUPS = {"user_id": 8, "movie_id": 4}
#: When false, sides of a join that are dealt out by one of its keys, here the cell, stay in place.
ALL_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"


def _tasks(df: DataFrame) -> int:
    """Rows here are few but long to read, so their tasks must not be merged by size."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def rating_totals(rated: DataFrame, key: str, mu: float, size: int = LIST) -> DataFrame:
    """``key, total, ratings, lists``: the sum of ``r - mu``, the number of ratings and the number of lists of each key."""
    count = F.count(F.lit(1))
    totals = rated.groupBy(key).agg((F.sum(F.col("rating").cast("double")) - count * F.lit(mu)).alias("total"), count.alias("ratings"),
                                    F.ceil(count / size).cast("int").alias("lists"))
    return reliable_checkpoint(totals.repartition(_tasks(rated), key))


def _first_cell(key: str, other: str, groups: dict[str, int]) -> Column:
    """The cells of a key are numbered from here on, one for each group of the ``other`` side."""
    return F.pmod(F.xxhash64(key), F.lit(groups.get(key, 1))).cast("int") * groups.get(other, 1)


def rated_lists(rated: DataFrame, totals: DataFrame, key: str, other: str, groups: dict[str, int] = {}) -> DataFrame:
    """``cell, key, list, rated``: the ``other`` id of each rating of a key, repeats too, in as many lists as ``totals`` says.

    With ``groups`` as in ``GROUPS``, each list is also cut by the group of the ``other`` ids.  The lists
    are kept on the executors' disks, dealt out by cell, until they are unpersisted.
    """
    # A key with more than one list has at least LIST ratings, so these are few.
    long = F.broadcast(totals.where("lists > 1").select(key, "lists"))
    place = F.coalesce(F.pmod(F.xxhash64(other), F.col("lists")), F.lit(0)).cast("int")
    cell = _first_cell(key, other, groups) + F.pmod(F.xxhash64(other), F.lit(groups.get(other, 1))).cast("int")
    cut = rated.join(long, key, "left").select(cell.alias("cell"), key, place.alias("list"), other)
    lists = cut.repartition(_tasks(rated), "cell").groupBy("cell", key, "list").agg(F.collect_list(other).alias("rated")).persist(StorageLevel.DISK_ONLY)
    lists.count()  # Only lists that are already there tell a join how they are dealt out.
    return lists


def next_offsets(totals: DataFrame, key: str, damping: float, lists: DataFrame, offsets: DataFrame, other: str, groups: dict[str, int] = {}) -> DataFrame:
    """``totals`` with the ``offset`` of each key, given those of the ``other`` side and its ``lists``."""
    first = _first_cell(other, key, groups)
    brought = (offsets.select(other, F.explode(F.sequence(F.lit(0), F.col("lists") - 1)).alias("list"), "offset")
               .withColumn("cell", F.explode(F.sequence(first, first + groups.get(key, 1) - 1))))
    # Dealt out like the lists, which therefore need not move.
    dealt = brought.repartition(_tasks(totals), "cell")
    each = lists.join(dealt, ["cell", other, "list"]).select(F.explode("rated").alias(key), "offset")
    taken = each.groupBy(key).agg(F.sum("offset").alias("taken"))
    return totals.join(taken, key).withColumn("offset", (F.col("total") - F.col("taken")) / (F.lit(damping) + F.col("ratings"))).drop("taken")


def fit_biases(ratings: DataFrame, sweeps: int = 10, movie_damping: float = 25.0, user_damping: float = 10.0,
               checkpoint_every: int = 5) -> tuple[float, DataFrame, DataFrame]:
    """``(mu, movie_biases[movie_id, ratings, movie_bias], user_biases[user_id, user_bias])``."""
    usable = ratings.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
    mu = usable.agg(F.avg(F.col("rating").cast("double"))).first()[0] or 0.0
    rated = usable.where(F.col("user_id").isNotNull())
    movies, users = rating_totals(rated, "movie_id", mu), rating_totals(rated, "user_id", mu)
    by_movie, by_user = rated_lists(rated, movies, "movie_id", "user_id", GROUPS), rated_lists(rated, users, "user_id", "movie_id", GROUPS)
    of_users, spark = users.withColumn("offset", F.lit(0.0)), ratings.sparkSession
    previous = spark.conf.get(ALL_KEYS)
    spark.conf.set(ALL_KEYS, "false")
    try:
        for sweep in range(1, sweeps + 1):
            settle = reliable_checkpoint if sweep % checkpoint_every == 0 or sweep == sweeps else lambda df: df
            of_movies = settle(next_offsets(movies, "movie_id", movie_damping, by_user, of_users, "user_id", GROUPS))
            of_users = settle(next_offsets(users, "user_id", user_damping, by_movie, of_movies, "movie_id", GROUPS))
    finally:
        spark.conf.set(ALL_KEYS, previous)
        by_movie.unpersist()
        by_user.unpersist()
    return mu, of_movies.select("movie_id", "ratings", F.col("offset").alias("movie_bias")), of_users.select("user_id", F.col("offset").alias("user_bias"))
