"""A full-text index over integer symbols: backward search and located matches."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    span = 1
    while True:
        following = np.zeros(len(text), np.int64)
        following[: len(text) - span] = rank[span:] + 1
        key = rank * (len(text) + 1) + following
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(len(text), np.int64)
        rank[order] = np.cumsum(np.r_[0, ordered[1:] != ordered[:-1]])
        if rank[order[-1]] == len(text) - 1:
            return order
        span *= 2


class WaveletTree:
    """Counts of a symbol in any prefix of a sequence, one bit of the symbol per level."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.shifts = range(max(1, int(size - 1).bit_length()) - 1, -1, -1)
        self.ones, self.zeros = [], []
        for shift in self.shifts:
            bits = (symbols >> shift) & 1
            ones = np.zeros(len(bits) + 1, np.int32)
            np.cumsum(bits, out=ones[1:])
            self.ones.append(ones)
            self.zeros.append(len(bits) - int(ones[-1]))
            symbols = np.r_[symbols[bits == 0], symbols[bits == 1]]

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its `end`."""
        start = np.zeros_like(end)
        for shift, ones, zeros in zip(self.shifts, self.ones, self.zeros, strict=True):
            one = (symbol >> shift) & 1 == 1
            start = np.where(one, zeros + ones[start], start - ones[start])
            end = np.where(one, zeros + ones[end], end - ones[end])
        return end - start


class FMIndex:
    """Index of a sequence of symbols from 1 to `size` - 1; 0 ends it.

    Only every `step`-th text position is stored; the others are found by
    walking back through the text.
    """

    def __init__(self, text: np.ndarray, size: int, step: int = 16):
        text = np.r_[text, 0].astype(np.int64)
        order = suffix_array(text)
        self.last = text[order - 1].astype(np.int32)
        self.tree = WaveletTree(self.last, size)
        self.before = np.r_[0, np.cumsum(np.bincount(text, minlength=size))]
        sampled = order % step == 0
        self.sampled, self.rows, self.places = sampled, np.flatnonzero(sampled), order[sampled]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the sorted suffixes that start with each pattern: first, end.

        `patterns` has one pattern of equal length per row.
        """
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.last), np.int64)
        alive = np.arange(len(patterns))
        for k in range(patterns.shape[1] - 1, -1, -1):
            symbol = patterns[alive, k]
            low[alive] = self.before[symbol] + self.tree.rank(symbol, low[alive])
            high[alive] = self.before[symbol] + self.tree.rank(symbol, high[alive])
            alive = alive[low[alive] < high[alive]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of the suffixes in these rows."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        walking = np.flatnonzero(~self.sampled[rows])
        while len(walking):
            symbol = self.last[rows[walking]]
            rows[walking] = self.before[symbol] + self.tree.rank(symbol, rows[walking])
            steps[walking] += 1
            walking = walking[~self.sampled[rows[walking]]]
        return self.places[np.searchsorted(self.rows, rows)] + steps
