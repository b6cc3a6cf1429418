"""Language identification by prediction by partial matching (PPM).

For each language a tree of byte contexts, from none to three bytes long, is counted over a sample of
labelled documents.  The probability of a byte is its share in the longest context that has seen it,
times an escape probability for each longer context that has not.  The statistics are frozen, so a
text's code length in a language is an exact sum, and the language with the shortest code is predicted.

Trees keep only the contexts seen, as sorted numbers with the costs of all languages side by side, so that
tasks look up a whole text at once and memory follows what was learned.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staygate.llm.rows import add_columns

UNKNOWN = "und"
SAMPLE_DOCUMENTS = 500
#: Bytes before a byte that may tell of it; with the byte itself they fill 32 bits.
CONTEXT = 3
SLICE_BYTES = 1 << 16


class ContextModel:
    """Frozen counts of runs of ``CONTEXT + 1`` bytes for each language."""

    def __init__(self, languages: list[str], runs: list[np.ndarray], counts: list[np.ndarray]):
        self.languages, self.runs, self.counts = languages, runs, counts

    @cached_property
    def trees(self) -> list[Tree]:
        """One tree of contexts for each context length, from none on."""
        trees: list[Tree] = []
        for length in range(CONTEXT + 1):
            seen = [_merged(runs & _last(length + 1), counts) for runs, counts in zip(self.runs, self.counts)]
            trees.append(Tree(length, seen, trees[-1] if trees else None))
        return trees

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0
        runs = np.sort(byte_runs(text))  # found faster in order
        bits = sum(self.trees[-1].bits(runs[i:i + SLICE_BYTES]).sum(axis=0) for i in range(0, len(runs), SLICE_BYTES))
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


class Tree:
    """Code lengths of bytes after contexts of one length, with a column for each language.

    A byte not seen in a context costs an escape, which has the weight of the number of different bytes
    seen there, and then what it costs in the next shorter context.  A context never seen costs nothing to leave.
    """

    def __init__(self, length: int, seen: list[tuple[np.ndarray, np.ndarray]], shorter: Tree | None):
        self.length, self.shorter, self.languages = length, shorter, len(seen)
        self.runs = np.unique(np.concatenate([runs for runs, _ in seen]))
        self.contexts = np.unique(self.runs >> 8)
        self.escapes = np.zeros((len(self.contexts), len(seen)))
        known = []
        for language, (runs, counts) in enumerate(seen):
            context = np.searchsorted(self.contexts, runs >> 8)
            kinds = np.bincount(context, minlength=len(self.contexts))
            total = kinds + np.bincount(context, counts, len(self.contexts))
            self.escapes[kinds > 0, language] = np.log2(total[kinds > 0] / kinds[kinds > 0])
            known.append((np.searchsorted(self.runs, runs), np.log2(total[context] / counts)))
        self.costs = self.escaped(self.runs)
        for language, (at, cost) in enumerate(known):
            self.costs[at, language] = cost

    def bits(self, runs: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.runs, runs), len(self.runs) - 1)
        costs, unseen = self.costs[at], self.runs[at] != runs
        if unseen.any():
            costs[unseen] = self.escaped(runs[unseen])
        return costs

    def escaped(self, runs: np.ndarray) -> np.ndarray:
        context = runs >> 8
        at = np.minimum(np.searchsorted(self.contexts, context), len(self.contexts) - 1)
        escape = np.where((self.contexts[at] == context)[:, None], self.escapes[at], 0)
        return escape + (self.shorter.bits(runs & _last(self.length)) if self.shorter else 8.0)


def _last(count: int) -> np.uint32:
    """A mask of the last ``count`` bytes of a run."""
    return np.uint32((1 << 8 * count) - 1)


def _merged(runs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values, at = np.unique(runs, return_inverse=True)
    return values, np.bincount(at, counts)


def byte_runs(text: str) -> np.ndarray:
    """A number for each byte of the text with the ``CONTEXT`` before it; a text starts after blanks."""
    data = np.frombuffer((" " * CONTEXT + text.lower()).encode(errors="replace"), np.uint8).astype(np.uint32)
    runs = data[:-CONTEXT]
    for i in range(1, CONTEXT + 1):
        runs = runs << 8 | data[i:len(data) - CONTEXT + i]
    return runs


def learn_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    sample: int = SAMPLE_DOCUMENTS) -> ContextModel:
    """Count the context trees on about ``sample`` whole documents of each language.

    Rows without text or language teach nothing.  Documents are drawn by a hash of their id.  What
    reaches the driver are the different runs of bytes in that sample.
    """
    known = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")) \
        .filter(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return ContextModel([], [], [])
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / n))])
    drawn = known.filter(F.pmod(F.xxhash64("id", F.lit(11)), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30)) \
        .select("lang", "text")
    runs = count_runs(drawn)
    return ContextModel(list(runs), [r for r, _ in runs.values()], [n for _, n in runs.values()])


def count_runs(texts: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """For each language the distinct runs of its texts and how often they occur."""
    def count(batches):
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                values, counts = np.unique(byte_runs(text), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(values), pa.string()),
                                                  pa.array(values.astype(np.int64)), pa.array(counts)],
                                                 names=["lang", "run", "n"])

    rows = texts.mapInArrow(count, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n")) \
        .toArrow().sort_by([("lang", "ascending"), ("run", "ascending")])
    langs, run, n = rows["lang"].to_numpy(), rows["run"].to_numpy().astype(np.uint32), rows["n"].to_numpy()
    return {str(lang): (run[langs == lang], n[langs == lang]) for lang in sorted(set(langs))}


def predict_language(docs: DataFrame, model: ContextModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the language's share of the probability of the text.

    A null text, or one without letters, is ``und`` with score 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        def compute(texts):
            found = [sent.value.predict(t) for t in texts]
            return [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
        return compute

    return add_columns(docs, [text_col], "lang_pred string, score double", start)


def held_out(id_col: str = "doc_id", folds: int = 5) -> Column:
    """Whether a document is kept from learning: one in ``folds``, by a checksum of its id."""
    return F.crc32(F.col(id_col).cast("string")) % folds == 0
