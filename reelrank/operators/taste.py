"""Recommend items by the taste of people who like the same things.

Each item that a person likes speaks for the items most similar to it.  What it says is added up,
and weighted a little by how popular the recommended item is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.ranking import top_n_per_group
from reelrank.operators.similar import most_similar

#: Similar items that each liked item speaks for, and the power of popularity in the score.
PARTNERS, POPULARITY = 50, 0.25


def recommend(likes: DataFrame, seen: DataFrame, n: int = 10) -> DataFrame:
    """``person, rank, item, score``: up to n items that the person has not ``seen``, best first.

    ``likes`` and ``seen`` have distinct ``person, item``.  Someone who likes nothing that others
    like too gets no rows.
    """
    partners = most_similar(likes, PARTNERS).select("item", "similar", "similarity")
    people = likes.groupBy(F.col("item").alias("similar")).agg(F.count("*").alias("people"))
    weighed = partners.join(people, "similar").select("item", "similar", (F.col("similarity") * F.pow("people", F.lit(POPULARITY))).alias("weight"))
    # An item's partners travel as one list, to the person's other lists and what the person has seen.
    lists = weighed.groupBy("item").agg(F.collect_list("similar").alias("items"), F.collect_list("weight").alias("weights"))
    known = seen.select("person", F.array("item").alias("items"), F.array(F.lit(None).cast("double")).alias("weights"))
    said = likes.join(lists, "item").select("person", "items", "weights").unionByName(known).repartition("person")
    each = said.select("person", F.explode(F.arrays_zip("items", "weights")).alias("one")).select("person", F.col("one.items").alias("item"), F.col("one.weights").alias("weight"))
    scores = each.groupBy("person", "item").agg(F.sum("weight").alias("score"), F.count_if(F.col("weight").isNull()).alias("seen"))
    unseen = scores.where("seen = 0").select("person", "item", F.round("score", 9).alias("score"))
    return top_n_per_group(unseen, ["person"], (("score", "desc"), ("item", "asc")), n).select("person", "rank", "item", "score")
