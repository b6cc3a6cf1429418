"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

A fingerprint has 64 bits, each the majority of that bit over the hashes of the document's word
shingles.  Two fingerprints at most ``max_distance`` bits apart agree on at least two of
``max_distance + 2`` bit ranges, so every linked pair meets in a bucket of two equal ranges.
Within a bucket fingerprints are compared bit-sliced: the i-th bits of all of them form one long
integer (a bit plane), carry-save counters add the differences of many pairs at once, and a block
of pairs is abandoned as soon as every pair in it has passed the distance.

Equal fingerprints are one node before any comparison.  A bucket over ``CELL_ROWS`` fingerprints is
dealt into cells that together hold each pair, so no task gets a bucket whole.  A cell returns a
spanning set of links, never all pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staygate.llm.rows import add_columns
from staygate.operators.graph import component_stars
from staygate.session import ensure_checkpoint_dir

HASH_SEED = 42
BITS = 64
CELL_ROWS = 20_000
PLANES_PER_CHECK = 8

# Bytes with A-Z lower-cased; bytes.split() then cuts at ASCII white space.
LOWER_ASCII = bytes(range(256)).lower()


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text; 0 for a text without words, all words as one shingle if they are few."""
    words = (text or "").encode().translate(LOWER_ASCII).split()
    if not words:
        return 0
    runs = [words[i:] for i in range(shingle_words)] if len(words) >= shingle_words else [[w] for w in words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in zip(*runs)], np.uint64)
    ones = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def add_fingerprints(docs: DataFrame, text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``docs`` with ``fingerprint``, the signed long that holds each text's 64 bits."""
    def start():
        return lambda texts: [pa.array(np.array([fingerprint(t, shingle_words) for t in texts],
                                                np.uint64).view(np.int64))]

    return add_columns(docs, [text_col], "fingerprint long", start)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (long) and ``component_id``.

    Documents link when their fingerprints differ in at most ``max_distance`` bits; component_id is
    the least id reachable over links, the document's own if it has none.  Texts without words
    share fingerprint 0 and link like any other.  Rows with a null id get a component when they
    link to a row that has an id, else null.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    marked = add_fingerprints(docs.select(id_col, text_col), text_col, shingle_words) \
        .select(id_col, "fingerprint").checkpoint()
    nodes = marked.groupBy("fingerprint").agg(F.min(id_col).alias("_first"))
    stars = component_stars(spark, fingerprint_links(nodes.select("fingerprint"), max_distance))
    placed = nodes.join(stars, F.col("fingerprint") == F.col("id"), "left") \
        .withColumn("_root", F.coalesce("component", "fingerprint"))
    least = placed.groupBy("_root").agg(F.min("_first").alias("component_id"))
    of_node = placed.join(least, "_root").select("fingerprint", "component_id")
    return marked.join(of_node, "fingerprint").select(id_col, "fingerprint", "component_id")


def fingerprint_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Distinct ``fingerprint`` values -> links (src, dst) that connect exactly the values
    connected by pairs at most ``max_distance`` bits apart."""
    keyed = fingerprints.select("fingerprint", F.explode(F.array(*_bucket_keys(max_distance))).alias("_key"))
    crowded = (keyed.groupBy("_key").agg(F.count(F.lit(1)).alias("_n"))
               .filter(F.col("_n") > 1)
               .withColumn("_parts", F.ceil(F.col("_n") / CELL_ROWS).cast("int")))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("_parts")).cast("int")
    others = F.sequence(F.lit(0), F.col("_parts") - 1)
    cells = F.transform(others, lambda other: F.struct(
        F.least(other, F.col("_part")).alias("a"), F.greatest(other, F.col("_part")).alias("b")))
    dealt = (keyed.join(crowded, "_key").withColumn("_part", part)
             .select("_key", F.explode(cells).alias("_cell"), "fingerprint")
             .select(F.xxhash64("_key", "_cell").alias("_cell"), "fingerprint"))
    return (dealt.repartition("_cell").sortWithinPartitions("_cell")
            .mapInArrow(lambda batches: _cell_links(batches, max_distance), "src long, dst long")
            .distinct())


def _bucket_keys(max_distance: int) -> list[Column]:
    """A hash for each choice of two equal bit ranges among ``max_distance + 2``."""
    edges = np.linspace(0, BITS, max_distance + 3).astype(int).tolist()
    ranges = [F.shiftrightunsigned(F.shiftleft("fingerprint", BITS - high), BITS - high + low)
              for low, high in zip(edges, edges[1:])]
    return [F.xxhash64(F.lit(i), F.lit(j), ranges[i], ranges[j])
            for i, j in combinations(range(len(ranges)), 2)]


def _cell_links(batches, max_distance: int):
    """Links within each cell of rows sorted by cell; only the cell being read is held over."""
    held_cells, held_values = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        cells = np.concatenate([held_cells, batch.column(0).to_numpy()])
        values = np.concatenate([held_values, batch.column(1).to_numpy()])
        last = np.searchsorted(cells, cells[-1]) if len(cells) else 0
        yield _link_batch(*compare_cells(cells[:last], values[:last], max_distance))
        held_cells, held_values = cells[last:], values[last:]
    yield _link_batch(*compare_cells(held_cells, held_values, max_distance))


def _link_batch(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], names=["src", "dst"])


def compare_cells(cells: np.ndarray, values: np.ndarray, max_distance: int):
    """Spanning links between values of the same cell at most ``max_distance`` bits apart.

    Cells are ordered by size, so that a block holds cells of like size and few of its lanes are
    idle at any offset.
    """
    starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]]) if len(cells) else np.empty(0, int)
    sizes = np.diff(np.r_[starts, len(cells)])
    order = np.argsort(sizes, kind="stable")
    order = order[sizes[order] > 1]
    links = []
    while len(order):
        filled = np.cumsum(sizes[order])
        like = sizes[order] <= max(8, 2 * sizes[order[0]])
        take = max(1, int(np.count_nonzero(like & (filled <= CELL_ROWS))))
        chosen, order = order[:take], order[take:]
        rows = np.concatenate([np.arange(starts[c], starts[c] + sizes[c]) for c in chosen])
        links.append(_compare_block(np.repeat(np.arange(take), sizes[chosen]), values[rows], max_distance))
    if not links:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate([s for s, _ in links]), np.concatenate([d for _, d in links])


def _compare_block(groups: np.ndarray, values: np.ndarray, max_distance: int):
    """Compare row i with row i + offset for every offset, all rows of the block at a time."""
    n = len(values)
    bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1)
    planes = [_pack(bits[:, b]) for b in range(BITS)]
    root = np.arange(n)
    for offset in range(1, int(np.bincount(groups).max())):
        pairs = _pack(groups[:-offset] == groups[offset:])
        near = pairs & ~_farther(planes, offset, pairs, max_distance)
        if near:
            lanes = np.unpackbits(np.frombuffer(near.to_bytes(n // 8 + 1, "little"), np.uint8),
                                  bitorder="little")
            for i in np.flatnonzero(lanes).tolist():
                a, b = root[i], root[i + offset]
                if a != b:
                    group = slice(*np.searchsorted(groups, [groups[i], groups[i] + 1]))
                    root[group][root[group] == max(a, b)] = min(a, b)
    linked = np.flatnonzero(root != np.arange(n))
    return values[linked], values[root[linked]]


def _farther(planes: list[int], offset: int, pairs: int, max_distance: int) -> int:
    """Lanes of ``pairs`` whose rows differ in more than ``max_distance`` bits."""
    width = max_distance.bit_length()
    counter = [0] * width  # counter[k] holds bit k of every lane's count
    passed = 0
    for b, plane in enumerate(planes):
        carry = (plane ^ (plane >> offset)) & pairs
        for k in range(width):
            counter[k], carry = counter[k] ^ carry, counter[k] & carry
        passed |= carry  # the count has outgrown its bits
        if b % PLANES_PER_CHECK == PLANES_PER_CHECK - 1 or b == BITS - 1:
            if passed | _above(counter, max_distance, pairs) == pairs:
                return pairs
    return passed | _above(counter, max_distance, pairs)


def _above(counter: list[int], limit: int, pairs: int) -> int:
    """Lanes whose count is greater than ``limit``."""
    above, equal = 0, pairs
    for k in reversed(range(len(counter))):
        if limit >> k & 1:
            equal &= counter[k]
        else:
            above |= equal & counter[k]
            equal &= ~counter[k]
    return above


def _pack(flags: np.ndarray) -> int:
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")
