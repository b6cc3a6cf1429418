"""Benchmark decontamination: find and remove passages of test items in training documents.

Each task gathers its documents into shards of bounded size, builds an FM-index over a shard's
words and searches every benchmark window in it backwards.  Only runs of words that the benchmark
also uses are indexed, since no window can reach past another word.  Located occurrences become
merged word spans, which ``remove_spans`` cuts out of the texts.

The benchmark travels to the tasks in blocks of at most ``BLOCK_WORDS`` words, so its size is
bounded whatever the benchmark; the documents are never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staygate.llm.fm_index import FMIndex
from staygate.llm.rows import SLICE_ROWS, add_columns, free_name
from staygate.session import ensure_checkpoint_dir

BLOCK_WORDS = 1_000_000
SHARD_WORDS = 1_000_000
SHARD_ROWS = 10_000

# Words are runs of ASCII digits, letters and any other characters beyond ASCII; A-Z are
# lower-cased and every other ASCII byte is a gap.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


class Windows:
    """Distinct windows of a block of benchmark items, as ids of the words they use."""

    def __init__(self, items: list[tuple[object, list[bytes]]], size: int):
        self.vocabulary: dict[bytes, int] = {}
        self.items = [item for item, _ in items]
        windows, owners = [np.zeros((0, size), np.int32)], [np.zeros(0, np.int64)]
        for at, (_, words) in enumerate(items):
            ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words], np.int32)
            # A shorter item is one window with zeros before it.
            padded = np.r_[np.zeros(max(0, size - len(ids)), np.int32), ids]
            windows.append(np.lib.stride_tricks.sliding_window_view(padded, size))
            owners.append(np.full(len(windows[-1]), at))
        self.patterns, window = np.unique(np.concatenate(windows), axis=0, return_inverse=True)
        self.lengths = (self.patterns > 0).sum(axis=1)
        owned = np.unique(np.stack([window.ravel(), np.concatenate(owners)]), axis=1)
        self.first_item = np.searchsorted(owned[0], np.arange(len(self.patterns) + 1))
        self.item_of = owned[1]


def benchmark_blocks(benchmark: DataFrame, item_col: str, text_col: str, size: int) -> Iterator[Windows]:
    """The benchmark's windows in blocks of bounded size; items without words have none."""
    block, words_held = [], 0
    for item, text in benchmark.select(item_col, text_col).toLocalIterator():
        if words := split_words(text):
            block.append((item, words))
            words_held += len(words)
        if words_held >= BLOCK_WORDS:
            yield Windows(block, size)
            block, words_held = [], 0
    yield Windows(block, size)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", window_words: int = 10) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_spans`` and ``hit_items`` of each whole text.

    A window is ``window_words`` consecutive words of an item, or all words of a shorter item.
    hit_spans holds the merged word ranges [first, last] that occurrences of windows cover, and
    hit_items the sorted distinct ids (as strings) of items with an occurring window; items without an id hit words all the same.  Null and
    empty texts have no words and no hits; an empty benchmark hits nothing.
    """
    item = F.col(f"`{item_col}`").cast("string").alias("item")
    blocks = benchmark_blocks(benchmark.select(item, F.col(f"`{item_text_col}`").alias("text")),
                              "item", "text", window_words)
    found, earlier = docs, False
    for windows in blocks:
        if earlier:  # one block at a time in a task's memory
            ensure_checkpoint_dir(docs.sparkSession)
            found = found.checkpoint()
        found = _search_block(found, windows, text_col, earlier)
        earlier = True
    return found


def _search_block(docs: DataFrame, windows: Windows, text_col: str, earlier: bool) -> DataFrame:
    added = StructType.fromDDL("n_words long, hit_spans array<struct<first:long,last:long>>, hit_items array<string>")
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in added.names])
    source = docs if earlier else kept
    schema = StructType(kept.schema.fields + added.fields)
    kept_names, names = kept.columns, schema.names
    sent = docs.sparkSession.sparkContext.broadcast(windows)

    def run(batches):
        block = sent.value
        for parts, words in _shards(batches, text_col, block.vocabulary):
            spans, items = search_shard(words, block)
            at = 0
            for part in parts:
                here = slice(at, at + part.num_rows)
                at += part.num_rows
                own_spans, own_items = spans[here], items[here]
                if earlier:
                    own_spans = [merge_spans(a + [(s["first"], s["last"]) for s in b])
                                 for a, b in zip(own_spans, part.column("hit_spans").to_pylist())]
                    own_items = [sorted({*a, *b}) for a, b in zip(own_items, part.column("hit_items").to_pylist())]
                columns = [part.column(c) for c in kept_names] + [
                    pa.array([len(w) for w in words[here]], pa.int64()),
                    pa.array([[{"first": a, "last": b} for a, b in s] for s in own_spans],
                             pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
                    pa.array(own_items, pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return source.mapInArrow(run, schema)


def _shards(batches, text_col: str, vocabulary: dict[bytes, int]):
    """Gather record batches and their texts' word ids (0: not in the benchmark) into shards."""
    parts, words, held = [], [], 0
    for batch in batches:
        for first in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(first, SLICE_ROWS)
            parts.append(part)
            for text in part.column(text_col).to_pylist():
                split = split_words(text)
                words.append(np.fromiter((vocabulary.get(w, 0) for w in split), np.int32, len(split)))
                held += len(split)
            if held >= SHARD_WORDS or len(words) >= SHARD_ROWS:
                yield parts, words
                parts, words, held = [], [], 0
    if parts:
        yield parts, words


def search_shard(texts: list[np.ndarray], windows: Windows) -> tuple[list[list[tuple[int, int]]], list[list[str]]]:
    """Merged hit spans and hit items of each text of word ids."""
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    items: list[list[str]] = [[] for _ in texts]
    if not len(windows.lengths):
        return spans, items
    starts = np.r_[0, np.cumsum([len(t) + 1 for t in texts])]
    passages, places = shared_runs(np.concatenate([np.r_[t, np.int32(0)] for t in texts]), int(windows.lengths.min()))
    if not len(passages):
        return spans, items
    index = FMIndex(passages)
    low, high = index.search(windows.patterns, windows.lengths)
    counts = high - low
    window = np.repeat(np.arange(len(counts)), counts)
    rows = np.arange(len(window)) - np.repeat(np.cumsum(counts) - counts, counts) + low[window]
    first = places[index.locate(rows)]

    edge = np.zeros(int(starts[-1]) + 1, np.int64)
    np.add.at(edge, first, 1)
    np.add.at(edge, first + windows.lengths[window], -1)
    covered = np.r_[0, (np.cumsum(edge) > 0).astype(np.int8)]
    opens, closes = np.flatnonzero(np.diff(covered) == 1), np.flatnonzero(np.diff(covered) == -1) - 1
    for a, b, doc in zip(opens.tolist(), closes.tolist(), (np.searchsorted(starts, opens, "right") - 1).tolist()):
        spans[doc].append((a - int(starts[doc]), b - int(starts[doc])))

    pairs = np.unique(np.stack([np.searchsorted(starts, first, "right") - 1, window]), axis=1)
    hit: dict[int, set[str]] = {}
    for doc, w in pairs.T.tolist():
        hit.setdefault(doc, set()).update(windows.item_of[windows.first_item[w]:windows.first_item[w + 1]].tolist())
    for doc, at in hit.items():
        items[doc] = sorted({windows.items[i] for i in at} - {None})
    return spans, items


def shared_runs(words: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of at least ``shortest`` non-zero words, a zero after each, and every entry's place."""
    known = np.r_[0, (words > 0).astype(np.int8), 0]
    first, end = np.flatnonzero(np.diff(known) == 1), np.flatnonzero(np.diff(known) == -1)
    long = end - first >= shortest
    sizes = end[long] - first[long] + 1  # with the zero that follows each run
    places = np.arange(int(sizes.sum())) + np.repeat(first[long] - (np.cumsum(sizes) - sizes), sizes)
    return words[places], places


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of word ranges; ranges that touch become one."""
    merged: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if merged and first <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
        else:
            merged.append((first, last))
    return merged


def remove_spans(found: DataFrame, text_col: str = "text") -> DataFrame:
    """``find_benchmark``'s rows with the hit spans cut out of the texts; other texts are unchanged."""
    whole = free_name(found, "_whole")
    renamed = found.withColumnRenamed(text_col, whole)
    cleaned = add_columns(renamed, [whole, "hit_spans"], f"`{text_col}` string", lambda: lambda texts, spans: [
        pa.array([cut_words(t, [(s["first"], s["last"]) for s in cut]) if cut else t
                  for t, cut in zip(texts, spans)], pa.string())])
    return cleaned.select(*[F.col(f"`{c}`") for c in found.columns])


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words of the spans and what stands between them."""
    data = text.encode()
    words = [m.span() for m in _WORD.finditer(data)]
    kept, at = [], 0
    for first, last in spans:
        kept.append(data[at:words[first][0]])
        at = words[last][1]
    return b"".join([*kept, data[at:]]).decode()
