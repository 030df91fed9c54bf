"""Find and remove benchmark passages in training documents."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.llm.fm_index import FMIndex
from fieldops.llm.texts import boxed, map_texts, unboxed

WINDOW_WORDS = 10
# Benchmark text sent to the executors at a time.  A larger benchmark is searched in blocks.
BLOCK_CHARS = 32_000_000

# Words are runs of digits, letters and all non-ASCII characters; A-Z count as a-z.
_TO_WORDS = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256))


def as_words(text: str | None) -> bytes:
    """The text in UTF-8, lower-cased, with a space for every byte that is in no word."""
    return (text or "").encode().lower().translate(_TO_WORDS)


class Phrases:
    """All windows of a set of benchmark items, with the items that hold each."""

    def __init__(self, items: list[tuple], window: int = WINDOW_WORDS):
        self.ids: list = []
        self.number: dict[bytes, int] = {}
        holders = defaultdict(set)
        for item_id, text in items:
            words = as_words(text).split()
            if words:
                self.ids.append(item_id)
                seq = [self.number.setdefault(w, len(self.number) + 1) for w in words]
                for i in range(max(1, len(seq) - window + 1)):
                    holders[tuple(seq[i:i + window])].add(len(self.ids) - 1)
        self.lengths = np.array([len(w) for w in holders], np.int64)
        self.windows = np.array([(0,) * (window - len(w)) + w for w in holders], np.int64).reshape(-1, window)
        self.first = np.concatenate([[0], np.cumsum([len(h) for h in holders.values()])]).astype(np.int64)
        self.items = np.array([i for h in holders.values() for i in sorted(h)], np.int64)

    def find(self, texts: list[str | None]) -> dict[str, list]:
        """For each text: its number of words, the numbers of the words hit, and the items found."""
        words = [as_words(t).split() for t in texts]
        counts = np.array([len(w) for w in words], np.int64)
        hits, found = [[] for _ in texts], [[] for _ in texts]
        result = {"n_words": counts, "hits": hits, "found": found}
        if not len(self.lengths) or not counts.sum():
            return result
        # One sequence of all texts with a 0 after each.  A word of no phrase is a 0 as well.
        ends = np.cumsum(counts + 1)
        seq = np.zeros(ends[-1] + 1, np.int64)
        for w, end in zip(words, ends):
            seq[end - 1 - len(w):end - 1] = np.fromiter(map(self.number.get, w, repeat(0)), np.int64, len(w))
        # Runs too short for any phrase, and all zeros but one between runs, need no index.
        edges = np.flatnonzero(np.diff(np.concatenate([[0], seq != 0, [0]]).astype(np.int8)))
        start, stop = edges[::2], edges[1::2]
        long = stop - start >= self.lengths.min()
        start, sizes = start[long], (stop - start + 1)[long]
        if not len(start):
            return result
        begin = np.cumsum(sizes) - sizes
        place = np.repeat(start - begin, sizes) + np.arange(sizes.sum())
        index = FMIndex(seq[place], len(self.number) + 1)
        low, high = index.search(self.windows, self.lengths)
        many = high - low
        if not many.sum():
            return result
        which = np.repeat(np.arange(len(many)), many)
        rows = np.arange(many.sum()) + np.repeat(low - (np.cumsum(many) - many), many)
        at = place[index.locate(rows)]
        # Removal spans of all hits, merged.
        covered = np.cumsum(np.bincount(at, minlength=len(seq) + 1)
                            - np.bincount(at + self.lengths[which], minlength=len(seq) + 1)) > 0
        hit = np.flatnonzero(covered)
        for doc, n in zip(np.searchsorted(ends, hit, "right").tolist(), hit.tolist()):
            hits[doc].append(n - int(ends[doc] - 1 - counts[doc]))
        pairs = np.unique(np.searchsorted(ends, at, "right") * len(self.lengths) + which)
        doc, which = np.divmod(pairs, len(self.lengths))
        many = self.first[which + 1] - self.first[which]
        item = self.items[np.arange(many.sum()) + np.repeat(self.first[which] - (np.cumsum(many) - many), many)]
        for d, i in np.unique(np.column_stack([np.repeat(doc, many), item]), axis=0).tolist():
            found[d].append(self.ids[i])
        return result


def _blocks(benchmark: DataFrame, window: int):
    """The benchmark as phrase sets of bounded size, each broadcast on its own."""
    items = benchmark.select("item_id", "text").filter("text <> ''")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = chars // BLOCK_CHARS + 1
    for b in range(n):
        part = items if n == 1 else items.filter(F.pmod(F.xxhash64("text"), F.lit(n)) == b)
        rows = [(None if r.item_id is None else str(r.item_id), r.text) for r in part.collect()]
        yield items.sparkSession.sparkContext.broadcast(Phrases(rows, window))


def find_benchmark(docs: DataFrame, benchmark: DataFrame, keep: tuple[str, ...] = ("doc_id",),
                   window: int = WINDOW_WORDS) -> DataFrame:
    """``keep`` columns, n_words, hits (numbers of the words inside a benchmark window) and items.

    A window is ``window`` consecutive words of an item, or all words of a shorter item.  Each
    task indexes its own documents and looks up all windows, so documents are never shuffled.
    Null and empty texts have no words.  An item without id marks words but is not listed.
    Repeated items count once, repeated documents each; empty tables give no hits or no rows.
    """
    rows, names = docs, []
    for i, sent in enumerate(_blocks(benchmark, window)):
        def make(sent=sent):
            return lambda texts: {n: v for n, v in zip((f"w{i}", f"h{i}", f"f{i}"), sent.value.find(texts).values())}
        rows = map_texts(rows, make, {f"w{i}": "long", f"h{i}": "array<long>", f"f{i}": "array<string>"},
                         keep=(*keep, "text", *names) if "text" not in keep else (*keep, *names))
        names += [f"w{i}", f"h{i}", f"f{i}"]

    def merged(kind: str):
        columns = [F.col(n) for n in names if n[0] == kind]
        return columns[0] if len(columns) == 1 else F.flatten(F.array(*columns))
    return rows.select(*keep, F.col("w0").alias("n_words"),
                       F.array_sort(F.array_distinct(merged("h"))).alias("hits"),
                       F.array_sort(F.array_distinct(F.array_compact(merged("f")))).alias("items"))


def _without(text: str, hits: list[int]) -> str:
    """The text without the given words and what stands between neighbouring ones."""
    if not hits:
        return text
    data = text.encode()
    spans = [m.span() for m in re.finditer(rb"[^ ]+", as_words(text))]
    out, at, last = [], 0, None
    for h in hits:
        if last is None or h != last + 1:
            out.append(data[at:spans[h][0]])
        at, last = spans[h][1], h
    return b"".join([*out, data[at:]]).decode()


def remove_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with every benchmark passage cut out; a document of nothing else is dropped."""
    found = find_benchmark(boxed(docs), benchmark, keep=("row", "text"), window=window).filter(
        "size(hits) = 0 or size(hits) < n_words")
    cut = map_texts(found, lambda: lambda texts, hits: {"cut": [
        t if t is None else _without(t, h) for t, h in zip(texts, hits)]},
        {"cut": "string"}, keep=("row",), given=("hits",))
    return unboxed(cut.withColumnRenamed("cut", "text"), docs)
