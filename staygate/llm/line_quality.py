"""Document quality by a linear-chain conditional random field (CRF) over lines.

Every line is good or bad.  Its own features and those of the lines next to it speak for either
label, and weights between labels tie neighbours together.  The forward-backward algorithm gives
each line's probability of being good, and their mean weighted by length is the document's quality.

Labels come per document and hold for all its lines.  Weights are fitted on a bounded sample.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staygate.llm.rows import add_columns

SAMPLE_DOCUMENTS = 4_000
STEPS, RATE, PENALTY = 150, 0.1, 1e-3
#: Most lines handled side by side, padding included.
PADDED_LINES = 1_000_000

_LETTERS = bytes(b for b in range(256) if b >= 128 or chr(b).isalpha())
_UPPER = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_PLAIN = _LETTERS + _DIGITS + b" .,;:'()-\t\r"
FEATURES = 10


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features of each line with its neighbours', and the lines' lengths; an empty text is one line."""
    lines = (text or "").split("\n")
    seen, rows = set(), []
    for line in lines:
        data, words = line.encode(errors="replace"), line.split()
        size, n = len(data) or 1, len(words) or 1
        symbols, upper = len(data.translate(None, _PLAIN)), size - len(data.translate(None, _UPPER))
        rows.append((1.0, min(1.0, 5 * symbols / size), upper / size, (size - len(data.translate(None, _DIGITS))) / size,
                     sum(map(eq, words, words[1:])) / n, 1 - len(set(words)) / n, min(1.0, line.count("|") / n),
                     min(2.0, size / n / 10), np.log1p(size) / 10, line in seen))
        seen.add(line)
    own = np.array(rows, np.float32)
    none = np.zeros((1, FEATURES), np.float32)
    near = np.hstack([own, np.vstack([none, own[:-1]]), np.vstack([own[1:], none])])
    return near, np.array([max(1, len(line)) for line in lines], np.float64)


class LineField:
    """Weights of features for a good line, and of each pair of neighbouring labels (bad 0, good 1)."""

    def __init__(self, features: np.ndarray, pairs: np.ndarray):
        self.features, self.pairs = features, pairs

    def good_lines(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probability that each line is good, and of each pair of labels in a row, padded to the
        longest text; and which entries are lines."""
        sizes = np.array([len(t) for t in texts])
        real = np.arange(sizes.max()) < sizes[:, None]
        scores = np.zeros((*real.shape, 2))
        scores[real, 1] = np.concatenate(texts) @ self.features
        emit = np.exp(scores - scores.max(axis=2, keepdims=True))
        step = np.exp(self.pairs - self.pairs.max())
        ahead, behind = np.empty_like(emit), np.ones_like(emit)
        ahead[:, 0] = emit[:, 0] / emit[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, real.shape[1]):
            now = ahead[:, t - 1] @ step * emit[:, t]
            ahead[:, t] = now / now.sum(axis=1, keepdims=True)
        for t in range(real.shape[1] - 2, -1, -1):
            now = (behind[:, t + 1] * emit[:, t + 1]) @ step.T
            behind[:, t] = np.where(real[:, t + 1, None], now / now.sum(axis=1, keepdims=True), 1.0)
        both = ahead * behind
        good = both[:, :, 1] / both.sum(axis=2)
        joint = ahead[:, :-1, :, None] * step * (emit * behind)[:, 1:, None, :]
        joint /= joint.sum(axis=(2, 3), keepdims=True)
        return good, joint * real[:, 1:, None, None], real

    def quality(self, features: list[np.ndarray], lengths: list[np.ndarray]) -> np.ndarray:
        """Length-weighted mean probability of good lines, for texts of any number and size."""
        result = np.empty(len(features))
        for chosen in _alike(features):
            good, _, real = self.good_lines([features[i] for i in chosen])
            for row, i in enumerate(chosen):
                result[i] = np.average(good[row, real[row]], weights=lengths[i])
        return np.clip(result, 0.0, 1.0)


def _alike(texts: list[np.ndarray]) -> list[list[int]]:
    """Groups of texts of like length, so that little of their common size is padding."""
    groups: list[list[int]] = []
    for i in sorted(range(len(texts)), key=lambda i: len(texts[i])):
        if not groups or len(texts[i]) * (len(groups[-1]) + 1) > PADDED_LINES or len(texts[i]) > 2 * len(texts[groups[-1][0]]) + 8:
            groups.append([])
        groups[-1].append(i)
    return groups


def fit_field(texts: list[np.ndarray], labels: np.ndarray) -> LineField:
    """Maximum likelihood by gradient ascent with adaptive steps; a document counts once, however long."""
    width = texts[0].shape[1] if texts else 3 * FEATURES
    weights = np.zeros(width + 4)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    groups = [(np.concatenate([texts[i] for i in g]), [texts[i] for i in g], labels[g]) for g in _alike(texts)]
    for step in range(1, STEPS + 1 if texts else 1):
        field = LineField(weights[:width], weights[width:].reshape(2, 2))
        gradient = -PENALTY * weights
        for lines, group, given in groups:
            good, joint, real = field.good_lines(group)
            share = 1 / real.sum(axis=1)
            gradient[:width] += (((given[:, None] - good) * share[:, None])[real] @ lines) / len(texts)
            wanted = np.zeros((len(group), 2, 2))
            wanted[np.arange(len(group)), given, given] = real.sum(axis=1) - 1
            gradient[width:] += ((wanted - joint.sum(axis=1)) * share[:, None, None]).sum(axis=0).ravel() / len(texts)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        weights = weights + RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return LineField(weights[:width], weights[width:].reshape(2, 2))


def learn_quality(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                  sample: int = SAMPLE_DOCUMENTS) -> LineField:
    """Fit the field on about ``sample`` whole labelled documents, drawn by a hash of their id.

    Rows without a label (0 or 1) teach nothing.  Without any, every document scores 0.5.  The lines' features are computed in
    tasks; only those of the sample reach the driver.
    """
    known = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")) \
        .filter(F.col("label").isin(0, 1))
    share = min(1.0, sample / max(1, known.count()))
    drawn = known.filter(F.pmod(F.xxhash64("id", F.lit(13)), F.lit(1 << 30)) < share * (1 << 30)).select("text", "label")

    def start():
        return lambda texts: [pa.array([line_features(t)[0].ravel() for t in texts], pa.list_(pa.float32()))]

    rows = add_columns(drawn, ["text"], "features array<float>", start).select("features", "label").toArrow()
    texts = [np.array(f.values, np.float32).reshape(-1, 3 * FEATURES) for chunk in rows["features"].chunks for f in chunk]
    return fit_field(texts, rows["label"].to_numpy())


def score_quality(docs: DataFrame, field: LineField, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the quality of each whole text from 0 to 1; a null text is an empty one."""
    def start():
        def compute(texts):
            features, lengths = zip(*map(line_features, texts))
            return [pa.array(field.quality(list(features), list(lengths)))]
        return compute

    return add_columns(docs, [text_col], "score double", start)
