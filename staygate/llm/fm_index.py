"""An FM-index over a sequence of small integers, built and searched with numpy.

Patterns are searched backwards, all at once: each step narrows every pattern's range of suffixes by
two rank queries on a wavelet matrix of the Burrows-Wheeler transform.  Occurrences are located by
stepping back from a suffix to the nearest sampled text position.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 16


class WaveletMatrix:
    """Rank of a symbol before a position, and the symbol at a position."""

    def __init__(self, symbols: np.ndarray):
        self.height = max(1, int(symbols.max(initial=0)).bit_length())
        self.words, self.before, self.zeros = [], [], []
        for level in reversed(range(self.height)):
            bits = (symbols >> level & 1).astype(bool)
            packed = np.packbits(bits, bitorder="little")
            packed = np.r_[packed, np.zeros(16 - len(packed) % 8, np.uint8)].view("<u8")
            self.words.append(packed)
            self.before.append(np.r_[0, np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.zeros.append(len(bits) - int(bits.sum()))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def _ones(self, level: int, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        below = self.words[level][word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[level][word] + np.bitwise_count(below)

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its position."""
        start = np.zeros_like(at)
        for level in range(self.height):
            one = (symbols >> (self.height - 1 - level) & 1).astype(bool)
            a, b = self._ones(level, start), self._ones(level, at)
            start = np.where(one, self.zeros[level] + a, start - a)
            at = np.where(one, self.zeros[level] + b, at - b)
        return at - start

    def access(self, at: np.ndarray) -> np.ndarray:
        symbols = np.zeros_like(at)
        for level in range(self.height):
            ones = self._ones(level, at)
            one = self._ones(level, at + 1) > ones
            symbols = symbols << 1 | one
            at = np.where(one, self.zeros[level] + ones, at - ones)
        return symbols


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Suffix order by prefix doubling.  Zeros end a passage: each differs from all others, so no
    comparison runs past one."""
    ends = text == 0
    rank = np.where(ends, np.cumsum(ends) - 1, text.astype(np.int64) + int(ends.sum()))
    n, step = len(text), 1
    order = np.argsort(rank, kind="stable")
    while True:
        ordered = rank[order]
        new = np.empty(n, np.int64)
        new[order] = np.cumsum(np.r_[0, ordered[1:] != ordered[:-1]])
        if n == 0 or new[order[-1]] == n - 1:
            return order
        following = np.zeros(n, np.int64)
        following[:-step] = new[step:] + 1
        rank = new * (n + 1) + following
        order, step = np.argsort(rank, kind="stable"), step * 2


class FMIndex:
    """``text`` holds symbols from 1; zeros separate passages and the last entry is a zero."""

    def __init__(self, text: np.ndarray):
        order = suffix_array(text)
        self.bwt = WaveletMatrix(text[order - 1].astype(np.int64))
        self.first = np.r_[0, np.cumsum(np.bincount(text))]
        self.size = len(text)
        # Each passage's first position is sampled too: no step back crosses a separator.
        sampled = (order % SAMPLE_EVERY == 0) | (text[order - 1] == 0)
        self.sampled = WaveletMatrix(sampled.astype(np.int64))
        self.samples = order[sampled]

    def search(self, patterns: np.ndarray, lengths: np.ndarray):
        """Suffix ranges [low, high) of the patterns, rows of ``patterns`` that are right-aligned."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.size, np.int64)
        width = patterns.shape[1]
        for back in range(1, width + 1):
            live = np.flatnonzero((lengths >= back) & (low < high))
            symbols = patterns[live, width - back].astype(np.int64)
            known = symbols < len(self.first) - 1
            high[live[~known]] = low[live[~known]]
            live, symbols = live[known], symbols[known]
            low[live] = self.first[symbols] + self.bwt.rank(symbols, low[live])
            high[live] = self.first[symbols] + self.bwt.rank(symbols, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes that do not begin with a separator."""
        found, steps = np.empty(len(rows), np.int64), 0
        waiting = np.arange(len(rows))
        while len(waiting):
            hit = self.sampled.access(rows) == 1
            found[waiting[hit]] = self.samples[self.sampled.rank(np.ones(int(hit.sum()), np.int64), rows[hit])] + steps
            waiting, rows = waiting[~hit], rows[~hit]
            symbols = self.bwt.access(rows)
            rows = self.first[symbols] + self.bwt.rank(symbols, rows)
            steps += 1
        return found
