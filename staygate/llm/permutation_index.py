"""Nearest neighbours by a permutation index.

A vector is represented by the order in which it sees a fixed set of pivots.  Each shard of the index
keeps, for every pivot, an inverted file of the vectors that have it among their nearest, with its
place in their order.  A query reads the files of its own nearest pivots, sums up how far each
vector's places differ from its own (Spearman's footrule, with absent pivots counted as last), and
reranks vectors by exact inner product, those with the least sums first.  It begins with a ``share``
of the shard and doubles what it has read until the new half adds next to nothing to the best, and a
sample of the rest adds nothing, so a large group of vectors whose sums hardly differ is read as far as it matters.
Equal vectors are indexed once.

Vectors are dealt to shards of about ``SHARD_ROWS`` rows and queries to blocks of ``QUERY_ROWS``, and one
task searches one shard for one block, so memory is bounded at any size.  Only each pair's best
``k`` leave a task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD_ROWS = 8_192
QUERY_ROWS = 4_096
PIVOTS = 128
SEED = 7
# Reranking watches so many best vectors, or k if that is more, and ends when at most this part of them is new.
WATCHED = 20
SETTLED = 0.05
# Every so many-th vector of the rest is sampled.
SAMPLED = 4


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
            vector_col: str = "embedding", pivots: int = PIVOTS, posted: int = 64, share: float = 0.05) -> DataFrame:
    """(query_id, rank, <id_col>, score): the ``k`` nearest found for every query, best first.

    ``queries`` has the columns of ``vectors``; a query's own id is no candidate.  Score is the
    inner product of the original vectors in double precision, ties go to the smaller id, and rank
    starts at 1.  Vectors that are null, zero, or hold null or non-finite components take no part.
    ``pivots`` distinct vectors are drawn for the index; all vectors are indexed under their
    ``posted`` nearest.
    """
    base, asked = (_usable(df, id_col, vector_col) for df in (vectors, queries))
    one_of_equal = base.groupBy(F.xxhash64("vector").alias("vector")).agg(F.min("id").alias("id"))
    drawn = [r["id"] for r in one_of_equal.orderBy(F.xxhash64("id", F.lit(SEED)), "id").limit(pivots).select("id").collect()]
    if not drawn:
        return _ranked(base.sparkSession.createDataFrame([], "query_id long, found array<struct<score:double,id:long>>"), k, id_col)
    axes = np.array([r["vector"] for r in base.filter(F.col("id").isin(drawn)).orderBy("id").collect()], np.float64)
    shards = max(1, math.ceil(base.count() / SHARD_ROWS))
    blocks = max(1, math.ceil(asked.count() / QUERY_ROWS))
    shard = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(shards)).cast("int")
    block = F.pmod(F.xxhash64("id", F.lit(2)), F.lit(blocks)).cast("int")
    left = base.select(shard.alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "id", "vector")
    right = asked.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
                         block.alias("block"), "id", "vector")

    def search(data: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if data.empty or wanted.empty:
            return pd.DataFrame({"query_id": [], "found": []})
        index = ShardIndex(data["id"].to_numpy(), np.stack(data["vector"].to_numpy()), axes, posted)
        found = index.search(wanted["id"].to_numpy(), np.stack(wanted["vector"].to_numpy()), k, share)
        return pd.DataFrame({"query_id": wanted["id"], "found": found})

    found = (left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block"))
             .applyInPandas(search, "query_id long, found array<struct<score:double,id:long>>"))
    return _ranked(found, k, id_col)


def _usable(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) in double precision, of the vectors that have a direction."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return df.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")) \
        .filter(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite
                & F.exists("vector", lambda x: x != 0))


def _ranked(found: DataFrame, k: int, id_col: str) -> DataFrame:
    """The best ``k`` over all shards.  Merging keeps no more than ``k`` results per query and task."""
    best = found.groupBy("query_id").agg(F.flatten(F.collect_list("found")).alias("found"))
    order = F.array_sort(F.transform("found", lambda f: F.struct((-f["score"]).alias("less"), f["id"].alias("id"))))
    return (best.select("query_id", F.posexplode(F.slice(order, 1, k)))
            .select("query_id", (F.col("pos") + 1).cast("int").alias("rank"),
                    F.col("col.id").alias(id_col), (-F.col("col.less")).alias("score")))


class ShardIndex:
    """Inverted files of one shard, one for each pivot.

    A file has two bytes per vector, its place in the vector's order or ``posted`` if it comes later:
    with about half of the vectors in every file, that is smaller and faster to add up than lists.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, posted: int):
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order] + 0.0  # makes -0.0 equal to 0.0
        rows = np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.itemsize * vectors.shape[1]))).ravel()
        _, first, group = np.unique(rows, return_index=True, return_inverse=True)
        # Distinct vectors stand in the order of their smallest ids; the ids of each stand together.
        by_id = np.argsort(first)
        rank = np.empty_like(by_id)
        rank[by_id] = np.arange(len(by_id))
        group = rank[group.ravel()]
        self.ids = ids[np.argsort(group, kind="stable")]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(group))])
        self.vectors, self.pivots = vectors[first[by_id]], pivots
        self.posted = min(posted, len(pivots))
        self.files = np.ascontiguousarray(np.minimum(self.places(self.vectors), self.posted).T.astype(np.uint16))

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Each pivot's place in each vector's order, nearest first."""
        order = np.argsort(-(vectors @ self.pivots.T), axis=1, kind="stable")
        places = np.empty_like(order, np.int32)
        np.put_along_axis(places, order, np.arange(len(self.pivots), dtype=np.int32)[None, :], axis=1)
        return places

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, share: float) -> list[list[dict]]:
        begin = max(5 * k, math.ceil(share * len(self.vectors)))
        results = []
        for own, query, places in zip(ids.tolist(), queries, self.places(queries)):
            own_files = np.flatnonzero(places < self.posted)
            later = np.maximum(self.files[own_files], places[own_files].astype(np.uint16)[:, None])
            # Footrule less what is the same for every vector: absent pivots stand last in both.
            footrule = later.sum(axis=0, dtype=np.uint16)
            best, scores = self.rerank(query, np.argsort(footrule, kind="stable"), begin, max(k + 1, WATCHED))
            found = [(-score, i) for score, v in zip(scores[:k + 1].tolist(), best[:k + 1].tolist())
                     for i in self.ids[self.starts[v]:min(self.starts[v + 1], self.starts[v] + k + 1)].tolist() if i != own]
            results.append([{"score": -less, "id": i} for less, i in sorted(found)[:k]])
        return results

    def rerank(self, query: np.ndarray, order: np.ndarray, begin: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``count`` best vectors and their scores, read in the given order until they settle.

        What is read doubles each time.  Where the order says nothing, as within a large group of alike
        vectors, each of the best is among the new half with even odds, so reading goes on to the group's end.
        A sample of the rest then finds what stands behind such a group.
        """
        best, scores, read, sampling = order[:0], np.empty(0), 0, False
        while len(order):
            part = slice(None, None, SAMPLED) if sampling else slice(read or begin)
            seen = np.concatenate([best, order[part]])
            # Summed row by row: a matrix product rounds by a row's place, which would break ties.
            scores = np.concatenate([scores, (self.vectors[order[part]] * query).sum(axis=1)])
            top = np.flatnonzero(scores >= np.partition(scores, -count)[-count]) if len(seen) > count else np.arange(len(seen))
            top = top[np.lexsort((seen[top], -scores[top]))][:count]
            added = (top >= len(best)).sum()
            settled = read > 0 and added <= (0 if sampling else SETTLED * count)
            read += len(seen) - len(best)
            best, scores, order = seen[top], scores[top], np.delete(order, part)
            if settled and sampling:
                break
            sampling = settled
        return best, scores
