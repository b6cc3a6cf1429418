"""Keys that share the most members, found without pairing up all keys of a busy member.

Pairing the keys of every member costs the square of a member's keys.  That is done only for members
with at most ``busy`` keys.  The few busy members of a key are kept as its badge instead.  A pair that also
shares an ordinary member just adds what their badges share.  Among keys that share busy members only,
the similarity depends on their badges and sizes alone, so for each badge and number of shared busy
members no more than the ``k + 1`` smallest keys can be among the best of anyone.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staygate.operators.topk import top_k
from staygate.session import new_work_dir

BUSY = 200
PAIRS_PER_TASK = 1_000_000


def most_similar(members: DataFrame, key: str, member: str, k: int = 10, min_shared: int = 2, busy: int = BUSY) -> DataFrame:
    """(<key>, rank, other, shared, similarity): for each key the ``k`` others with the most similar members.

    Similarity is the number of members of both keys divided by that of either.  Pairs with fewer than
    ``min_shared`` (at least 1) common members don't count, and ties go to the smaller other key.  Repeated rows of
    ``members`` change nothing; rows with a null have no part.  The result is exact for any ``busy``.
    """
    spark = members.sparkSession
    folder = new_work_dir(spark, "similar-keys")
    rows = members.select(F.col(key).alias("key"), F.col(member).alias("member")).dropna().distinct()
    rows.write.parquet(f"{folder}/members")  # read several times below
    rows = spark.read.parquet(f"{folder}/members")
    per_member = rows.groupBy("member").agg(F.count(F.lit(1)).alias("keys")).filter(F.col("keys") > 1)
    crowded = per_member.filter(F.col("keys") > busy).select("member")
    paired = per_member.filter(F.col("keys") <= busy)
    # Few members make many pairs, so the pairs and not the size of the members decide how many tasks make them.
    expected = paired.agg(F.sum(F.col("keys") * (F.col("keys") - 1) / 2)).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(expected / PAIRS_PER_TASK))
    ordinary = rows.join(paired.select("member"), "member").repartition(tasks, "member")

    badges = rows.join(crowded, "member").groupBy("key").agg(F.sort_array(F.collect_list("member")).alias("badge"))
    (rows.groupBy("key").agg(F.count(F.lit(1)).alias("size")).join(badges, "key", "left")
     .withColumn("badge", F.coalesce("badge", F.array().cast(badges.schema["badge"].dataType)))
     .write.parquet(f"{folder}/keys"))
    keys = spark.read.parquet(f"{folder}/keys")

    one, two = (keys.select(*[F.col(c).alias(f"{c}{n}") for c in keys.columns]) for n in (1, 2))
    pairs = (ordinary.withColumnRenamed("key", "key1").join(ordinary.withColumnRenamed("key", "key2"), "member")
             .filter(F.col("key1") < F.col("key2")).groupBy("key1", "key2").agg(F.count(F.lit(1)).alias("shared"))
             .join(one, "key1").join(two, "key2")
             .withColumn("shared", F.col("shared") + F.size(F.array_intersect("badge1", "badge2")))
             .filter(F.col("shared") >= min_shared))
    both_ways = pairs.select(F.explode(F.array(
        F.struct(F.col("key1").alias("key"), F.col("size1").alias("size"), F.col("key2").alias("other"), F.col("size2").alias("other_size"), "shared"),
        F.struct(F.col("key2").alias("key"), F.col("size2").alias("size"), F.col("key1").alias("other"), F.col("size1").alias("other_size"), "shared"),
    )).alias("pair")).select("pair.*")

    # A pair found both ways has its true count in ``both_ways`` and at most that here.
    found = (both_ways.unionByName(_alike_by_badge(keys, k, min_shared)).groupBy("key", "size", "other", "other_size")
             .agg(F.max("shared").alias("shared"))
             .withColumn("similarity", F.col("shared") / (F.col("size") + F.col("other_size") - F.col("shared"))))
    best = top_k(found, ["key"], [F.desc("similarity"), F.asc("other")], k)
    return best.select(F.col("key").alias(key), "rank", "other", "shared", "similarity")


def _alike_by_badge(keys: DataFrame, k: int, min_shared: int) -> DataFrame:
    """Candidates that share enough busy members, counting no others."""
    wearing = keys.filter(F.size("badge") >= min_shared)
    smallest = top_k(wearing, ["badge"], [F.asc("size"), F.asc("key")], k + 1).drop("rank")
    badges = wearing.select("badge").distinct()
    busy = badges.select("badge", F.explode("badge").alias("member"))
    related = (busy.join(busy.withColumnRenamed("badge", "other_badge"), "member").groupBy("badge", "other_badge")
               .agg(F.count(F.lit(1)).alias("shared")).filter(F.col("shared") >= min_shared))
    others = smallest.select(F.col("badge").alias("other_badge"), F.col("key").alias("other"), F.col("size").alias("other_size"))
    order = Window.partitionBy("badge", "shared").orderBy("other_size", "other")
    few = (related.join(others, "other_badge").withColumn("place", F.row_number().over(order))
           .filter(F.col("place") <= k + 1).select("badge", "other", "other_size", "shared"))
    return wearing.join(few, "badge").filter(F.col("key") != F.col("other")).select("key", "size", "other", "other_size", "shared")
