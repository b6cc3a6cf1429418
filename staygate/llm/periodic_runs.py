"""Periodic runs of words, found with a dictionary of basic factors.

The dictionary names every stretch of 1, 2, 4, 8, ... words so that equal stretches of a text have equal
names; a name of twice the length comes from the two names it joins.  If a stretch of L words comes again
p <= L words later, and not before, both lie in a run whose smallest period is p.  The places where this holds for
one p follow each other without a gap from the run's start until the stretch no longer fits, so every
such series of places gives a whole run.  A run is proposed at one length only, the least that is no shorter
than its period, where three periods always suffice for such a place.

Stretches that occur once in a text cannot be part of a longer repeated one and are dropped on the way;
what is left of ordinary prose shrinks fast.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staygate.llm.rows import add_columns

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def collapse_runs(docs: DataFrame, text_col: str = "text", min_length: int = 6, min_periods: int = 4) -> DataFrame:
    """``docs`` with ``runs`` (array of start, length, period) and ``collapsed``, the text with one period of each.

    Words are what ASCII white space separates, numbered from 0.  A run is a longest possible stretch whose
    words repeat those ``period`` words before, for the smallest such period, with at least ``min_length`` words and
    ``min_periods`` (3 or more) periods.  Runs are ordered by start, then period.  ``collapsed`` has the words that no run
    holds after its first period, joined by one space.  A null or empty text has no runs and collapses to an
    empty one.  Columns of these names are replaced.
    """
    if min_periods < 3:
        raise ValueError("runs of fewer than three periods can be missed")

    def start():
        def compute(texts):
            texts = [(text or "").encode().split() for text in texts]
            ends = np.cumsum([0, *map(len, texts)])
            found = find_runs(texts, min_length, min_periods)
            owner = np.searchsorted(ends, found[:, 0], "right") - 1
            starts = found - np.stack([ends[owner], 0 * owner, 0 * owner], axis=1)
            runs = pa.StructArray.from_arrays([pa.array(c) for c in np.ascontiguousarray(starts.T)], fields=list(RUN))
            cuts = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
            # +1 where words begin to be dropped and -1 after the last: above 0 inside any run's repeats.
            depth = np.zeros(ends[-1] + 1, np.int64)
            np.add.at(depth, found[:, 0] + found[:, 2], 1)
            np.add.at(depth, found[:, 0] + found[:, 1], -1)
            kept = np.cumsum(depth) == 0
            collapsed = [b" ".join(words if low == high else [words[i] for i in np.flatnonzero(kept[end:end + len(words)])])
                         for words, end, low, high in zip(texts, ends, cuts, cuts[1:])]
            return [pa.ListArray.from_arrays(cuts, runs), pa.array(collapsed, pa.binary()).cast(pa.string())]
        return compute

    return add_columns(docs, [text_col], "runs array<struct<start:long,length:long,period:long>>, collapsed string", start)


def find_runs(texts: list[list[bytes]], min_length: int = 6, min_periods: int = 4) -> np.ndarray:
    """(start, length, period) of every run, ordered; starts count the words of all texts in a row."""
    known: dict[bytes, int] = defaultdict(lambda: len(known))
    words = np.fromiter((known[w] for text in texts for w in text), np.int64)
    # Names differ between texts, so that no stretch comes again in another one.
    names = np.repeat(np.arange(len(texts)), list(map(len, texts))) * len(known) + words
    at, size, found = np.arange(len(words)), 1, [np.empty((0, 3), np.int64)]
    while len(at):
        order = np.argsort(names, kind="stable")
        at, names = at[order], names[order]
        again = names[1:] == names[:-1]
        period = at[1:] - at[:-1]
        close = again & (period <= size) & (2 * period > size)
        found.append(_series(at[:-1][close], period[close], size))

        repeated = np.r_[again, False] | np.r_[False, again]
        at, fresh = at[repeated], np.cumsum(np.r_[True, ~again])[repeated]
        name_at = np.zeros(len(words) + size, np.int64)
        name_at[at] = fresh
        follower = name_at[at + size]
        at, names = at[follower > 0], (fresh * (len(words) + 1) + follower)[follower > 0]
        order = np.argsort(at, kind="stable")
        at, names, size = at[order], names[order], 2 * size
    runs = np.concatenate(found)
    runs = runs[(runs[:, 1] >= min_length) & (runs[:, 1] >= min_periods * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _series(at: np.ndarray, period: np.ndarray, size: int) -> np.ndarray:
    """The runs given by places without a gap between them that have the same period."""
    order = np.argsort(at)
    at, period = at[order], period[order]
    breaks = np.flatnonzero((np.diff(at) != 1) | (np.diff(period) != 0)) + 1
    first, last = np.r_[0, breaks][:len(at)], np.r_[breaks, len(at)][:len(at)] - 1
    return np.stack([at[first], at[last] - at[first] + period[first] + size, period[first]], axis=1)
