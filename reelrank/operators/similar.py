"""Exact similarity of items by the people who like them.

Two items are compared by the number of people who like both.  Someone who likes k items adds
to k * k / 2 pairs, so very active people must not be left to one task: their items are cut into
blocks, and each pair of blocks is dealt out on its own.

Most pairs have only a few people in common, so adding up before a shuffle saves little.  Pairs are
therefore never shuffled: each item belongs to a group, and lists of items go to the groups of the
items they are liked with.  There all pairs of an item meet, are counted and cut to the best.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.ranking import top_n_per_group

#: Items of one person in a block, on average; a task gets pairs of at most two blocks at once.
BLOCK = 256
#: Pairs that a group counts in memory, on average.
PAIRS = 1_000_000


def block_pairs(likes: DataFrame, block: int = BLOCK) -> DataFrame:
    """``items, others, same``: every two blocks of one person's items once, a block with itself included.

    ``likes`` has distinct ``person, item``.
    """
    counts = likes.groupBy("person").agg(F.ceil(F.count("*") / block).alias("blocks"))
    cut = likes.join(counts, "person").withColumn("block", F.pmod(F.xxhash64("item"), F.col("blocks")))
    blocks = cut.groupBy("person", "block").agg(F.collect_list("item").alias("items"))
    others = blocks.select("person", F.col("block").alias("other"), F.col("items").alias("others"))
    met = blocks.join(others, "person").where("block <= other")
    return met.repartition("person", "block", "other").select("items", "others", (F.col("block") == F.col("other")).alias("same"))


def item_groups(likes: DataFrame) -> int:
    """Into how many groups the items are dealt, so that each counts a bounded number of pairs."""
    pairs = likes.groupBy("person").count().agg(F.sum(F.col("count") * F.col("count"))).first()[0] or 0
    return max(int(likes.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-pairs // PAIRS))


def partners(likes: DataFrame, block: int = BLOCK) -> DataFrame:
    """``group, item, people, similar, others, common`` for all two items that someone likes both of, in both directions.

    ``people`` and ``others`` like the one and the other item.  The rows of an item lie in one task, that of its ``group``.
    """
    groups = item_groups(likes)

    def group_of(item: Column) -> Column:
        return F.pmod(F.xxhash64(item["item"]), F.lit(groups)).cast("int")

    liked = likes.groupBy("item").agg(F.count("*").cast("int").alias("people"))
    sized = likes.join(liked, "item").select("person", F.struct("item", "people").alias("item"))
    met = block_pairs(sized, block)
    sides = F.when(F.col("same"), F.array(F.struct("items", "others"))).otherwise(
        F.array(F.struct("items", "others"), F.struct(F.col("others").alias("items"), F.col("items").alias("others"))))
    each = met.select(F.explode(sides).alias("side")).select("side.*")
    dealt = each.select(F.explode(F.array_distinct(F.transform("items", group_of))).alias("group"), "items", "others").select(
        "group", F.filter("items", lambda item: group_of(item) == F.col("group")).alias("items"),
        # Two plain lists take a third of the room of a list of pairs.
        F.col("others.item").alias("similar"), F.col("others.people").alias("others")).repartition(groups, "group")
    pairs = dealt.select("group", F.explode("items").alias("own"), "similar", "others").select(
        "group", "own.*", F.explode(F.arrays_zip("similar", "others")).alias("other")).select("group", "item", "people", "other.*")
    return pairs.where("item != similar").groupBy("group", "item", "people", "similar", "others").agg(F.count("*").alias("common"))


def common_likes(likes: DataFrame, block: int = BLOCK) -> DataFrame:
    """``a, b, common`` for all items ``a < b`` that someone likes both of."""
    return partners(likes, block).where("item < similar").select(F.col("item").alias("a"), F.col("similar").alias("b"), "common")


def most_similar(likes: DataFrame, n: int, block: int = BLOCK) -> DataFrame:
    """``item, rank, similar, common, similarity``: for each item the n with the largest share of common people."""
    similarity = F.col("common") / (F.col("people") + F.col("others") - F.col("common"))
    ranked = top_n_per_group(partners(likes, block).withColumn("similarity", similarity), ["group", "item"], (("similarity", "desc"), ("similar", "asc")), n)
    return ranked.select("item", "rank", "similar", "common", "similarity")
