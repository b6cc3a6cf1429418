"""Exact search for the highest integer inner products, by selection over global histograms.

All vectors are scored for every query, more than once but never stored.  First, tasks count how many
scores fall into each of some wide bins, Spark adds the counts up, and the bin that holds a query's
k-th highest score is cut into finer bins, until a bin is a single score.  Then one more pass keeps the
scores that reach it.  Ties at the k-th score go to the smaller ids.

Queries are taken in blocks of bounded size, which travel to the tasks with their code.  The driver holds
one block and one number for each of its queries; vectors are read where they lie and never shuffled.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staygate.session import new_work_dir

BLOCK_QUERIES = 2_048
BIN_BITS = 11
VECTORS_AT_ONCE = 1_024
RESULT = "query_id long, {} long, score long"


def highest_scores(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, id_col: str = "vec_id",
                   vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, <id_col>, score): the ``k`` highest inner products of each query, ties to the smaller id.

    Each component x of a vector counts as floor(scale * x).  ``queries`` has the columns of ``vectors``,
    and a query's own id is no candidate.  With fewer candidates than ``k``, all are returned.  Vectors
    that are null or hold null or non-finite components, and rows without an id, take no part; vectors
    of different lengths are not compared.  Scores must fit 64 bits.
    """
    spark = vectors.sparkSession
    base, asked = (_whole_numbers(df, scale, id_col, vector_col) for df in (vectors, queries))
    folder = new_work_dir(spark, "highest-scores")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    longest = {r["size"]: r["norm"] for r in base.groupBy("size").agg(F.max(norm).alias("norm")).collect()}
    spark.createDataFrame([], RESULT.format("id")).write.parquet(f"{folder}/none")
    for size, count in sorted(asked.groupBy("size").count().collect()):
        if size not in longest:
            continue
        blocks = math.ceil(count / BLOCK_QUERIES)
        for number in range(blocks):
            rows = asked.filter((F.col("size") == size) & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == number)).collect()
            if rows:
                block = QueryBlock(rows, size, longest[size], k)
                found = _search(base.filter(F.col("size") == size).select("id", "vector"), block)
                found.write.parquet(f"{folder}/{size}-{number}")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    found = spark.read.option("recursiveFileLookup", True).schema(RESULT.format("id")).parquet(folder)
    return (found.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def _whole_numbers(df: DataFrame, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector, size) of the usable rows; doubles hold the whole numbers."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.filter(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
    return rows.select(F.col(id_col).cast("long").alias("id"),
                       F.transform(vector, lambda x: F.floor(x * scale).cast("double")).alias("vector"),
                       F.size(vector_col).alias("size"))


def _search(base: DataFrame, block: QueryBlock) -> DataFrame:
    """Refine the block's brackets until each is one score, then keep the scores that reach it."""
    highest_first = Window.partitionBy("query").orderBy(F.desc("bin"))
    while block.shift:
        block.shift = max(0, block.shift - BIN_BITS)
        counts = (base.mapInArrow(block.histogram, "query int, bin int, wanted long, count long")
                  .groupBy("query", "bin", "wanted").agg(F.sum("count").alias("count")))
        reached = counts.withColumn("reached", F.sum("count").over(highest_first))
        kth = reached.filter((F.col("reached") >= F.col("wanted")) & (F.col("reached") - F.col("count") < F.col("wanted")))
        block.narrow(kth.select("query", "bin", (F.col("reached") - F.col("count")).alias("above")).collect())
    return base.mapInArrow(block.reaching, RESULT.format("id"))


class QueryBlock:
    """Queries with the bracket of their k-th highest score: it starts at ``low`` and is 2**shift wide
    before each refinement, and the ``wanted``-th highest score within it is the one looked for.

    A query with fewer candidates than ``k`` keeps the lowest bracket, which lets all of them pass.
    """

    def __init__(self, rows: list, size: int, longest: float, k: int):
        self.ids = np.array([r["id"] for r in rows])
        vectors = np.array([r["vector"] for r in rows], np.float64).reshape(len(rows), size)
        bound = int(np.sqrt((vectors ** 2).sum(axis=1)).max() * longest * (1 + 1e-9)) + 1
        if bound >= 1 << 62:
            raise ValueError("inner products do not fit 64 bits")
        # Doubles add whole numbers exactly up to 2**53; larger ones need integers, which are slower.
        self.kind = np.float64 if bound < 1 << 53 else np.int64
        self.vectors = np.ascontiguousarray(vectors.astype(self.kind).T)
        self.shift = (2 * bound).bit_length()
        self.low, self.k = np.full(len(rows), -bound), k
        self.wanted = np.full(len(rows), k)

    def scores(self, batches):
        """(ids, scores above their lowest bracket's start) of some vectors at a time, a row for each
        vector; -1 marks a query itself."""
        places = {key: n for n, key in enumerate(self.ids.tolist())}
        for batch in batches:
            for first in range(0, batch.num_rows, VECTORS_AT_ONCE):
                part = batch.slice(first, VECTORS_AT_ONCE)
                ids = part.column(0).to_numpy()
                vectors = part.column(1).flatten().to_numpy().reshape(len(ids), -1).astype(self.kind, copy=False)
                above = (vectors @ self.vectors).astype(np.int64) - self.low
                own = [(n, places[key]) for n, key in enumerate(ids.tolist()) if key in places]
                if own:
                    above[tuple(zip(*own))] = -1
                yield ids, above

    def histogram(self, batches):
        """Per query, how many of the task's scores fall into each bin, down to where they suffice."""
        bins = 1 << BIN_BITS
        counts = np.zeros(len(self.ids) * bins, np.int64)
        for _, above in self.scores(batches):
            bin_of = above >> self.shift
            _, query = inside = np.nonzero((bin_of >= 0) & (bin_of < bins))
            counts += np.bincount(query * bins + bin_of[inside], minlength=len(counts))
        counts = counts.reshape(-1, bins)
        higher = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
        query, bin_of = np.nonzero((counts > 0) & (higher < self.wanted[:, None]))
        yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(bin_of, pa.int32()),
                                          pa.array(self.wanted[query]), pa.array(counts[query, bin_of])],
                                         names=["query", "bin", "wanted", "count"])

    def narrow(self, kth: list) -> None:
        """Go on with the bin that holds each query's k-th score."""
        for query, bin_of, above in kth:
            self.low[query] += bin_of << self.shift
            self.wanted[query] -= above

    def reaching(self, batches):
        """The scores above the k-th, and of those equal to it the smallest ids."""
        for ids, above in self.scores(batches):
            order = np.argsort(ids, kind="stable")
            ids, above = ids[order], above[order]
            equal = above == 0
            row, query = np.nonzero((above > 0) | equal & (np.cumsum(equal, axis=0) <= self.k))
            yield pa.RecordBatch.from_arrays(
                [pa.array(self.ids[query]), pa.array(ids[row]), pa.array(above[row, query] + self.low[query])],
                names=["query_id", "id", "score"])
