"""Ranked lexical search by inverted lists, a term at a time.

Documents are indexed in shards of bounded size.  A shard has one list for each term: the documents
that hold it and how often.  A query reads its terms' lists from the rarest term to the commonest and
adds each posting's gain to its document's accumulator.  Once the greatest gains of the terms still to
come, added up, are below the k-th best score so far, no further document can get among the best:
no more accumulators are made, and those that exist are updated to their exact scores.

Weights come from counts over all shards, so a document scores the same in any of them.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staygate.session import new_work_dir

# A term is a run of ASCII letters, digits and non-ASCII characters; only ASCII letters are lower-cased.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UTF8_TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

SHARD_WORDS = 2_000_000
# Pairs of a query and a term that one task answers at once.
BLOCK_TERMS = 500_000
LAST_ID = (1 << 63) - 1
LISTS = pa.schema([("shard", pa.int64()), ("term", pa.binary()), ("documents", pa.list_(pa.int64())),
                   ("counts", pa.list_(pa.int64()))])


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   query_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """(<query_col>, rank, <id_col>, score): the ``k`` documents that score highest for each query.

    With N documents that have terms, L terms in all and df documents with a term, the term weighs
    w = floor(1000 ln((2N + 2) / (2 df + 1))).  Where it occurs tf times in a document of n terms, it adds
    w * (10^9 tf div (1000 tf + 8 m)) with m = 10 + (90 n N div L), in 64-bit integers.  Only scores above 0
    count.  Equal scores rank by ascending id, documents without an id last.

    Null and empty texts have no terms; a query without any has no rows.  Query rows with equal ids
    (or none) are one query for all of their terms.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "ranked-search")
    # Written first, so that Spark knows its size when it plans the join that drops all other lists.
    # Every query asks for the empty term, whose list names a shard's documents.
    terms = F.array_union(F.array(F.lit("")), F.regexp_extract_all(
        F.translate(F.coalesce(F.col(query_text_col), F.lit("")), UPPER, LOWER), F.lit(TERM_PATTERN), 0))
    (queries.select(F.col(query_col).alias("query"), F.explode(terms.cast("array<binary>")).alias("term")).distinct()
     .write.parquet(f"{folder}/asked"))
    asked = spark.read.parquet(f"{folder}/asked")
    inverted_lists(docs, id_col, text_col).join(asked.select("term"), "term", "left_semi").write.parquet(f"{folder}/lists")
    lists = spark.read.parquet(f"{folder}/lists")

    postings = F.size("documents").cast("long")
    corpus = lists.filter(F.col("term") == F.lit(b"")).agg(
        F.sum(postings).alias("documents"), F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n)).alias("words")).first()
    documents, words = corpus["documents"] or 0, corpus["words"] or 1
    frequencies = lists.groupBy("term").agg(F.sum(postings).alias("df"))
    blocks = max(1, math.ceil(asked.count() / BLOCK_TERMS))
    asking = (asked.groupBy(F.pmod(F.xxhash64("query"), F.lit(blocks)).alias("block"), "term")
              .agg(F.collect_list(F.struct("query")).alias("asking")))
    weighted = asking.join(frequencies, "term").withColumn("weight", _weight(documents, F.col("df")))

    def search(group: pa.Table) -> pa.Table:
        return search_shard(group, documents, words, k)

    kind = queries.schema[query_col].dataType.simpleString()
    found = (lists.join(weighted, "term").select("block", "shard", "term", "df", "weight", "asking", "documents", "counts")
             .groupBy("block", "shard").applyInArrow(search, f"query {kind}, id long, score long"))
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)
            .select(F.col("query").alias(query_col), "rank", F.nullif("id", F.lit(LAST_ID)).alias(id_col), "score"))


def _weight(documents: int, df: Column) -> Column:
    return F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * df + 1))).cast("long")


def inverted_lists(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(shard, term, documents, counts): where each term occurs and how often, shard by shard.

    The list of the empty term names the shard's documents and counts their terms; all other lists
    have places in that one, in ascending order.  Documents without terms are left out.
    """
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)), F.col(text_col).cast("binary"))

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        shard = Shard(first)
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                shard.add(key, text.as_py() or b"")
                if shard.words >= SHARD_WORDS:
                    yield shard.lists()
                    shard = Shard(shard.number + 1)
        yield shard.lists()

    return rows.mapInArrow(index, "shard long, term binary, documents array<long>, counts array<long>")


class Shard:
    """Documents under way to be inverted."""

    def __init__(self, number: int):
        self.number, self.words = number, 0
        self.terms: dict[bytes, int] = defaultdict(lambda: len(self.terms))
        self.terms[b""]
        self.keys, self.lengths, self.found, self.counts = [], [], [], []

    def add(self, key: int, text: bytes) -> None:
        words = _UTF8_TERM.findall(text.lower())
        if words:
            terms, counts = np.unique(np.fromiter(map(self.terms.__getitem__, words), np.int64, len(words)), return_counts=True)
            self.keys.append(key)
            self.lengths.append(len(words))
            self.found.append(terms)
            self.counts.append(counts)
            self.words += len(words)

    def lists(self) -> pa.RecordBatch:
        if not self.keys:
            return pa.RecordBatch.from_pylist([], LISTS)
        places = np.repeat(np.arange(len(self.keys)), list(map(len, self.found)))
        terms, counts = np.concatenate(self.found), np.concatenate(self.counts)
        order = np.argsort(terms, kind="stable")
        sizes = np.bincount(terms, minlength=len(self.terms))
        sizes[0] = len(self.keys)
        ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
        return pa.RecordBatch.from_arrays([
            pa.array(np.full(len(sizes), self.number)), pa.array(list(self.terms), pa.binary()),
            pa.ListArray.from_arrays(ends, np.concatenate([self.keys, places[order]])),
            pa.ListArray.from_arrays(ends, np.concatenate([self.lengths, counts[order]]))], schema=LISTS)


def search_shard(lists: pa.Table, documents: int, words: int, k: int) -> pa.Table:
    """The best ``k`` of one shard for each query, from the lists of the terms they ask for."""
    lists = lists.sort_by([("df", "ascending"), ("term", "ascending")]).combine_chunks()
    own = pc.index(lists["term"], b"").as_py()
    keys, lengths = (lists[c][own].values.to_numpy() for c in ("documents", "counts"))
    norms = 8 * (10 + 90 * lengths * documents // words)

    places, gains, bounds = [], [], []
    for at, (holders, counts, weight) in enumerate(zip(lists["documents"], lists["counts"], lists["weight"].to_pylist())):
        holders, counts = holders.values.to_numpy(), counts.values.to_numpy()
        if at == own:
            holders, counts = holders[:0], counts[:0]
        places.append(holders)
        gains.append(weight * (1_000_000_000 * counts // (1000 * counts + norms[holders])))
        bounds.append(int(gains[-1].max(initial=0)))

    asking = lists["asking"].chunk(0)
    queries = asking.flatten().field(0).dictionary_encode(null_encoding="encode")
    rows = np.repeat(np.arange(len(lists)), np.diff(asking.offsets.to_numpy()))
    numbers = queries.indices.to_numpy()
    order = np.argsort(numbers, kind="stable")
    wanted = np.split(rows[order], np.cumsum(np.bincount(numbers))[:-1])

    found = [best_documents([places[r] for r in terms], [gains[r] for r in terms], [bounds[r] for r in terms], keys, k)
             for terms in wanted]
    which = np.repeat(np.arange(len(found)), [len(best) for best, _ in found])
    return pa.table({"query": queries.dictionary.take(pa.array(which)),
                     "id": keys[np.concatenate([best for best, _ in found])],
                     "score": np.concatenate([scores for _, scores in found])})


def best_documents(places: list[np.ndarray], gains: list[np.ndarray], bounds: list[int], keys: np.ndarray,
                   k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``k`` best documents, given each term's postings, rarest term first."""
    scores = np.zeros(len(keys), np.int64)
    to_come, passed, taking_new = sum(bounds), 0, True
    for holders, gain, bound in zip(places, gains, bounds):
        if not taking_new:
            held = scores[holders] > 0
            holders, gain = holders[held], gain[held]
        scores[holders] += gain
        to_come, passed = to_come - bound, passed + bound
        if taking_new and to_come < passed and len(scores) >= k:
            # A document not met yet could at best tie with the k-th, and might have a smaller id.
            taking_new = to_come >= np.partition(scores, -k)[-k]
    least = max(1, np.partition(scores, -k)[-k]) if len(scores) >= k else 1
    best = np.flatnonzero(scores >= least)
    best = best[np.lexsort((keys[best], -scores[best]))][:k]
    return best, scores[best]
