"""Connected components of an undirected graph by alternating large-star and small-star steps.

Each round rewires every edge towards the least node seen so far, first from the larger
neighbours and then from the smaller ones, until each component is a star around its least node.
Rounds grow with the logarithm of the longest chain, not with its length, so there is no round
limit.  A round is two grouped minimums (combined map-side) and two joins; a hub's edges are never
gathered in one row, and adaptive execution splits its partition.  The edge table is checkpointed
each round, so lineage stays short and a lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staygate.session import ensure_checkpoint_dir


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes`` (id) and ``edges`` (src, dst) -> (id, component) with component the least id of
    the node's component.  Edges with an endpoint missing from ``nodes`` or null are ignored."""
    ids = nodes.select("id").distinct()
    known = (edges.select("src", "dst")
             .join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
             .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi"))
    stars = component_stars(spark, known)
    return (ids.join(stars, "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))


def component_stars(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``edges`` (src, dst) -> (id, component) for every node that is not the least of its
    component; component is that least node.  Loops and null endpoints are ignored."""
    ensure_checkpoint_dir(spark)
    links = (edges.filter(F.col("src") != F.col("dst"))
             .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
             .distinct().checkpoint())
    before = None
    while (state := _state(links)) != before:
        before = state
        links = _small_star(_large_star(links)).checkpoint()
    return links.select(F.col("src").alias("id"), F.col("dst").alias("component"))


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the least node of its neighbourhood."""
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.min("dst").alias("_least"))
    return (both.filter(F.col("dst") > F.col("src")).join(least, "src")
            .select(F.col("dst").alias("src"), F.least("src", "_least").alias("dst")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the least of them."""
    least = links.groupBy("src").agg(F.min("dst").alias("_least"))
    moved = (links.join(least, "src").filter(F.col("dst") != F.col("_least"))
             .select(F.col("dst").alias("src"), F.col("_least").alias("dst")))
    return moved.unionByName(least.withColumnRenamed("_least", "dst")).distinct()


def _state(links: DataFrame) -> tuple:
    """A fingerprint of the edge set: equal before and after a round only when nothing moved."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst")),
                           F.sum(F.hash("src", "dst").cast("long"))).first())
