"""Sort all suffixes of many short strings by induction, with queues that spill to disk."""

from __future__ import annotations

import tempfile
from collections import defaultdict

import numpy as np

from fieldops.llm.fm_index import suffix_array

# Suffixes held in memory by all queues of a pass; beyond it they wait in files.
QUEUED_IN_MEMORY = 32_000_000


class SuffixQueue:
    """A priority queue of suffixes by first symbol, first in, first out within a symbol.

    Induction adds the suffixes of a symbol in their final order, so appending keeps each
    symbol's part sorted, in memory or in its file.
    """

    def __init__(self, folder: str, limit: int = QUEUED_IN_MEMORY):
        self._folder, self._limit, self._held = folder, limit, 0
        self._parts = defaultdict(list)
        self._on_disk = set()

    def add(self, symbols: np.ndarray, suffixes: np.ndarray) -> None:
        order = np.argsort(symbols, kind="stable")
        suffixes = suffixes[order]
        counts = np.bincount(symbols)
        ends = np.cumsum(counts)
        for symbol in np.flatnonzero(counts).tolist():
            self._parts[symbol].append(suffixes[ends[symbol] - counts[symbol]:ends[symbol]])
        self._held += len(suffixes)
        if self._held > self._limit:
            for symbol, parts in self._parts.items():
                with open(f"{self._folder}/{symbol}", "ab" if symbol in self._on_disk else "wb") as f:
                    for part in parts:
                        part.tofile(f)
                self._on_disk.add(symbol)
            self._parts.clear()
            self._held = 0

    def take(self, symbol: int) -> np.ndarray:
        parts = self._parts.pop(symbol, [])
        self._held -= sum(map(len, parts))
        if symbol in self._on_disk:
            self._on_disk.discard(symbol)
            parts = [np.fromfile(f"{self._folder}/{symbol}", np.int32), *parts]
        return np.concatenate(parts) if parts else np.zeros(0, np.int32)


def _induce(text: np.ndarray, rising: np.ndarray, seeds: np.ndarray, limit: int) -> np.ndarray:
    """Order of all suffixes that the given order of the seeds implies.

    ``rising`` marks suffixes smaller than the next one; a seed is a rising suffix after a
    falling one.  One pass upwards places the falling suffixes, one downwards the rising ones.
    """
    with tempfile.TemporaryDirectory() as up, tempfile.TemporaryDirectory() as down:
        symbols = text[seeds]
        by_symbol = seeds[np.argsort(symbols, kind="stable")]
        ends = np.cumsum(np.bincount(symbols, minlength=256))
        queue, falling = SuffixQueue(up, limit), []

        def before(suffixes, want_rising, symbol, queue):
            """Queue the suffixes one symbol longer; return those that start with ``symbol``."""
            longer = suffixes[suffixes > 0] - 1
            longer = longer[rising[longer] == want_rising]
            first = text[longer]
            same = first == symbol
            queue.add(first[~same], longer[~same])
            return longer[same]

        for symbol in range(256):
            batch, placed = queue.take(symbol), []
            while len(batch):
                placed.append(batch)
                batch = before(batch, False, symbol, queue)
            falling.append(np.concatenate(placed) if placed else batch)
            before(by_symbol[ends[symbol - 1] if symbol else 0:ends[symbol]], False, symbol, queue)
        queue, order = SuffixQueue(down, limit), []
        for symbol in range(255, 0, -1):
            batch, placed = queue.take(symbol), []
            while len(batch):
                placed.append(batch)
                batch = before(batch, True, symbol, queue)
            before(falling[symbol][::-1], True, symbol, queue)
            order += [*placed, falling[symbol][::-1]]
            falling[symbol] = None
        return np.concatenate([*order, np.flatnonzero(text == 0)[::-1].astype(np.int32)])[::-1]


def sort_suffixes(text: np.ndarray, limit: int = QUEUED_IN_MEMORY) -> np.ndarray:
    """Suffixes of ``text`` (bytes; zeros end strings, the last one too) in order.

    Zeros are smaller than all bytes, and an earlier zero is smaller than a later one.
    """
    n = len(text)
    # A suffix rises if its first symbol that differs from the next one is smaller; zeros rise.
    differs = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    runs = np.diff(differs, prepend=-1)
    up = np.append(text[differs[:-1]] < text[differs[:-1] + 1], True)
    rising = np.repeat(up, runs) | (text == 0)
    seeds = np.flatnonzero(rising & np.concatenate([[False], ~rising[:-1]]) | (text == 0)).astype(np.int32)
    # Name the pieces from seed to seed by their order, then sort the sequence of names.
    order = _induce(text, rising, seeds, limit)
    is_seed = np.zeros(n, bool)
    is_seed[seeds] = True
    is_seed[text == 0] = False
    order = order[is_seed[order]]
    random = np.random.default_rng(0)
    offset = np.arange(n, dtype=np.int32) - np.repeat(np.append(np.int32(0), seeds), np.diff(seeds, prepend=0, append=n))
    codes = random.integers(0, 1 << 63, (int(offset.max()) + 2, 256), np.uint64)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(codes[offset, text])])
    following = np.append(seeds[1:], n - 1)
    digest = sums[following] - sums[seeds] + codes[following - seeds, text[following]]
    number = np.zeros(n, np.int32)
    number[seeds] = np.arange(len(seeds))
    sorted_digests = digest[number[order]]
    names = np.zeros(len(seeds), np.int64)
    names[number[order]] = np.cumsum(np.concatenate([[1], sorted_digests[1:] != sorted_digests[:-1]]))[:len(order)]
    return _induce(text, rising, seeds[suffix_array(names)], limit)


def common_prefixes(text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place of ``text``, the suffix before its own in order, and the symbols they share.

    If the symbols before both suffixes agree, it is one less than for the place before; only
    the other places are compared, eight symbols at a time.
    """
    n = len(text)
    places = np.arange(n, dtype=np.int32)
    previous = np.full(n, n - 1, np.int32)
    previous[order[1:]] = order[:-1]
    left = np.where(text == 0, places, np.int32(n))
    left = np.minimum.accumulate(left[::-1])[::-1] - places  # symbols up to the next zero
    before, other = np.roll(text, 1), text[previous - 1]
    fresh = np.flatnonzero((before != other) | (before == 0) | (places == 0) | (previous == 0)).astype(np.int32)
    eights = np.lib.stride_tricks.sliding_window_view(np.concatenate([text, np.zeros(8, np.uint8)]), 8)
    length = np.zeros(len(fresh), np.int32)
    most = np.minimum(left[fresh], left[previous[fresh]])
    live = np.arange(len(fresh))
    while len(live := live[length[live] < most[live]]):
        a = eights[fresh[live] + length[live]].view(np.uint64).ravel()
        b = eights[previous[fresh[live]] + length[live]].view(np.uint64).ravel()
        x = a ^ b
        same = np.where(x == 0, 8, np.bitwise_count((x & (~x + np.uint64(1))) - np.uint64(1)) >> 3)
        length[live] += same
        live = live[same == 8]
    length = np.minimum(length, most)
    return previous, np.repeat(length + fresh, np.diff(fresh, append=n)) - places
