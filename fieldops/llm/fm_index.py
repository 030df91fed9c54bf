"""An FM-index over a sequence of word numbers: where do given phrases occur?"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 16


class WaveletMatrix:
    """Ranks of symbols in a sequence, one bit level at a time."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.levels = []
        seq = symbols
        for level in range(max(1, (size - 1).bit_length()) - 1, -1, -1):
            bits = (seq >> level & 1).astype(bool)
            ones = np.concatenate([[0], np.cumsum(bits, dtype=np.int32)])
            self.levels.append((level, ones, len(seq) - int(ones[-1])))
            seq = np.concatenate([seq[~bits], seq[bits]])
        self.base = self._descend(np.arange(size), np.zeros(size, np.int64))

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, ones, zeros in self.levels:
            at = np.where(symbols >> level & 1, zeros + ones[at], at - ones[at])
        return at

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each place."""
        return self._descend(symbols, at) - self.base[symbols]

    def access(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at each place, and how often it occurs before."""
        symbols = np.zeros(len(at), np.int64)
        for level, ones, zeros in self.levels:
            bit = ones[at + 1] - ones[at]
            at = np.where(bit, zeros + ones[at], at - ones[at])
            symbols |= bit.astype(np.int64) << level
        return symbols, at - self.base[symbols]


def suffix_array(seq: np.ndarray) -> np.ndarray:
    """Suffixes in order; zeros are separators, each smaller than the next and than all words.

    Every round doubles the length by which suffixes are sorted; only ties are sorted again.  A
    suffix's rank is the first place of its group of ties.
    """
    n = len(seq)
    cuts = seq == 0
    key = np.where(cuts, np.cumsum(cuts), seq.astype(np.int64) + int(cuts.sum()))
    live = np.arange(n)
    order, rank, slot, step = np.empty(n, np.int64), np.empty(n, np.int64), live, 1
    while len(live):
        by_key = np.argsort(key, kind="stable")
        live, key = live[by_key], key[by_key]
        order[slot] = live
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        sizes = np.diff(first, append=len(live))
        rank[live] = np.repeat(slot[first], sizes)
        tied = np.repeat(sizes > 1, sizes)
        live, slot = live[tied], slot[tied]
        after = live + step
        key = rank[live] * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        step *= 2
    return order


class FMIndex:
    """Index of ``seq``, whose symbols are 0 (separator) to ``size`` - 1; it ends with a 0."""

    def __init__(self, seq: np.ndarray, size: int):
        order = suffix_array(seq)
        before = seq[order - 1]
        self.wavelet = WaveletMatrix(before, size)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(seq, minlength=size))])
        # Places after a separator are sampled too, so a walk to the left never crosses one.
        kept = (order % SAMPLE_EVERY == 0) | (before == 0)
        self.sampled = np.concatenate([[0], np.cumsum(kept)])
        self.places = order[kept]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward search for all phrases at once: the rows [low, high) of each.

        ``phrases`` is a matrix of symbols, each row right-aligned and padded with zeros.
        """
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.first[-1])
        width = phrases.shape[1]
        for i in range(1, width + 1):
            live = np.flatnonzero((lengths >= i) & (low < high))
            c = phrases[live, width - i]
            low[live] = self.first[c] + self.wavelet.rank(c, low[live])
            high[live] = self.first[c] + self.wavelet.rank(c, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The place of each row's suffix: walk left to a sampled place and count the steps."""
        at, steps = rows.copy(), np.zeros(len(rows), np.int64)
        walking = np.arange(len(rows))
        while len(walking := walking[self.sampled[at[walking] + 1] == self.sampled[at[walking]]]):
            c, before = self.wavelet.access(at[walking])
            at[walking] = self.first[c] + before
            steps[walking] += 1
        return self.places[self.sampled[at]] + steps
