"""Cut byte strings into segments such that equal windows fall into equally anchored segments."""

from __future__ import annotations

import numpy as np

WINDOW = 200
ANCHOR = 16  # bytes that are hashed to choose an anchor


def _hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ANCHOR bytes from each place on."""
    n = len(data) - ANCHOR + 1
    part = np.zeros(len(data) - 7, np.uint64)
    for i in range(8):
        part |= data[i:len(data) - 7 + i].astype(np.uint64) << np.uint64(8 * i)
    h = part[:n] * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(29)
    h += part[8:8 + n]
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ h >> np.uint64(31)


def _sliding_min(keys: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive keys, from minima of blocks from both ends."""
    n = len(keys) - width + 1
    blocks = np.concatenate([keys, np.full(-len(keys) % width, ~np.uint64(0))]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def segments(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share an anchor: text number, first window, windows and anchor hash.

    The anchor of a window is the ANCHOR bytes in it with the smallest hash, the first if there
    are several.  It depends on the window alone, so equal windows have equal anchors at equal
    offsets.  A segment reaches from its first window's start to its last window's end.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < WINDOW:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    hashes = _hashes(data)
    bits = np.uint64(int(len(data)).bit_length())
    place = np.arange(len(hashes), dtype=np.uint64)
    low = _sliding_min(hashes >> bits << bits | place, WINDOW - ANCHOR + 1) & ((np.uint64(1) << bits) - np.uint64(1))
    ends = np.cumsum(sizes)
    text = np.repeat(np.arange(len(texts)), sizes)[:len(low)]
    inside = np.arange(len(low)) + WINDOW <= ends[text]
    change = np.concatenate([[True], (low[1:] != low[:-1]) | (text[1:] != text[:-1]) | ~inside[:-1]]) & inside
    first = np.flatnonzero(change)
    total = np.concatenate([[0], np.cumsum(inside)])
    windows = np.diff(total[first], append=total[-1])
    return text[first], first - (ends - sizes)[text[first]], windows, hashes[low[first].astype(np.int64)]


def anchor_places(bodies: list[bytes], anchors: list[int]) -> list[int]:
    """Where in each segment its anchor (a signed hash) starts."""
    sizes = np.array([len(b) for b in bodies], np.int64)
    if not len(sizes):
        return []
    starts = np.cumsum(sizes) - sizes
    hashes = _hashes(np.frombuffer(b"".join(bodies), np.uint8)).view(np.int64)
    same = np.flatnonzero(hashes == np.repeat(np.array(anchors, np.int64), sizes)[:len(hashes)])
    return (same[np.searchsorted(same, starts)] - starts).tolist()
