"""Remove passages that occur more than once in a corpus, found by sorting suffixes.

A passage is any 200 bytes that also start elsewhere.  Documents are cut into segments around
anchors (see ``anchors``): equal windows of 200 bytes have equal anchors, so they meet in one shard
if segments are dealt by anchor.  Segments whose anchor occurs once hold nothing repeated and
stay behind.  Each shard sorts all suffixes of its segments; a window is repeated if it shares
200 bytes with a neighbour in that order.

A very frequent anchor, such as one in a common passage with differing text around it, has too many
segments for one shard.  They are cut into short runs of windows at fixed distances from the anchor,
and each run gets a new anchor: all bytes that its windows have in common.  The shorter the run, the
longer that anchor, so runs in differing text part company, while equal windows stay together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.llm.anchors import WINDOW, anchor_places, segments
from fieldops.llm.induced_sorting import common_prefixes, sort_suffixes
from fieldops.llm.texts import map_batches, map_texts, sliced
from fieldops.session import materialize, temporary_copies

SHARD_BYTES = 2 << 20  # text that is sorted at a time; sorting takes some 50 times that

# Segments of one anchor that hold more text than this are cut into runs of fewer windows, first of
# the first number in RUNS.  Runs of one window with equal anchors are copies.
GROUP_BYTES = SHARD_BYTES // 16
RUNS = (24, 4, 1)

# A segment's place is its first byte times this, plus its number of windows.
_PLACE = 256


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows with two hashes that name a document; rows that repeat one share them."""
    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("k1"),
                       F.xxhash64("text", F.lit("second"), "doc_id").alias("k2"))


def _anchors(docs: DataFrame) -> DataFrame:
    """(k1, anchor, place) of every segment."""
    def work(texts):
        text, start, windows, anchor = segments([(t or "").encode() for t in texts])
        ends = np.searchsorted(text, np.arange(1, len(texts)))
        return {"anchors": np.split(anchor.view(np.int64), ends), "places": np.split(start * _PLACE + windows, ends)}

    rows = materialize(map_texts(_keyed(docs), lambda: work, {"anchors": "array<long>", "places": "array<long>"},
                                 keep=("k1",)), "anchors")
    return rows.select("k1", F.explode(F.arrays_zip("anchors", "places")).alias("s")).select(
        "k1", F.col("s.anchors").alias("anchor"), F.col("s.places").alias("place"))


def _candidates(docs: DataFrame) -> DataFrame:
    """Segments whose anchor occurs elsewhere: k1, k2, start, anchor, segment (a digest), body.

    ``body`` is there for the first segment of each content in a task.  The second has an empty
    one, which tells that it is repeated; the rest add nothing and have null.
    """
    each = _anchors(docs)
    # Written, so that Spark can split the join below at an anchor that very many documents have.
    shared = materialize(each.groupBy("anchor").count().filter("count > 1").select("anchor"), "shared")
    lists = each.join(shared, "anchor").groupBy("k1").agg(F.collect_set(F.struct("place", "anchor")).alias("own"))
    rows = _keyed(docs).drop("doc_id").join(lists, "k1").select(
        "k1", "k2", "text", F.col("own.place").alias("places"), F.col("own.anchor").alias("anchors"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times: dict[bytes, int] = {}
        for batch in batches:
            for part in sliced(batch, "text"):
                out = {n: [] for n in ("k1", "k2", "start", "anchor", "segment", "body")}
                for k1, k2, text, places, anchors in zip(*(part.column(i).to_pylist() for i in range(5))):
                    data = text.encode()
                    for place, anchor in dict(zip(places, anchors)).items():
                        start, windows = divmod(place, _PLACE)
                        body = data[start:start + windows + WINDOW - 1]
                        digest = xxhash.xxh3_128_digest(body)
                        n = times[digest] = times.get(digest, 0) + 1
                        for name, value in zip(out, (k1, k2, start, anchor, digest,
                                                     body if n == 1 else b"" if n == 2 else None)):
                            out[name].append(value)
                kinds = [pa.int64()] * 4 + [pa.binary()] * 2
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out.values(), kinds)], names=[*out])
    return materialize(map_batches(
        rows, run, "k1 long, k2 long, start long, anchor long, segment binary, body binary"), "segments", outlive=True)


def repeated_windows(bodies: list[bytes], again: np.ndarray) -> list[list[int]]:
    """For each string, the runs of its windows that also start elsewhere: first, end, first, ...

    ``again`` marks strings that occur more than once as a whole.
    """
    text = np.frombuffer(b"".join(b + b"\xff" for b in bodies), np.uint8) + np.uint8(1)  # 0xff is not in UTF-8
    previous, shared = common_prefixes(text, sort_suffixes(text))
    both = np.flatnonzero(shared >= WINDOW)
    sizes = np.array([len(b) + 1 for b in bodies])
    ends = np.cumsum(sizes)
    hit = np.repeat(again, sizes) & (np.repeat(ends, sizes) - np.arange(len(text)) > WINDOW)
    hit[both] = True
    hit[previous[both]] = True
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
    owner = np.searchsorted(ends, edges[::2], "right")
    runs = (edges.reshape(-1, 2) - (ends - sizes)[owner][:, None]).ravel()
    return [r.tolist() for r in np.split(runs, 2 * np.searchsorted(owner, np.arange(1, len(bodies))))]


def _sorted_shards(bodies: DataFrame) -> DataFrame:
    """(segment, runs) of the segments with repeated windows, from sorted suffixes.

    Spark sorts each task's segments by anchor, on disk if need be.  The task then sorts the suffixes
    of SHARD_BYTES of text at a time, always of whole anchors.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts: dict[bytes, bytes] = {}
        times: dict[bytes, int] = {}
        size, last = 0, None

        def found():
            runs = repeated_windows([*texts.values()], np.array([times[d] > 1 for d in texts])) if texts else []
            some = [(d, r) for d, r in zip(texts, runs) if r]
            return pa.RecordBatch.from_arrays([pa.array([d for d, _ in some], pa.binary()),
                                               pa.array([r for _, r in some], pa.list_(pa.int64()))],
                                              names=["segment", "runs"])

        for batch in batches:
            for anchor, digest, body in zip(*(batch.column(c).to_pylist() for c in ("anchor", "segment", "body"))):
                if anchor != last and size > SHARD_BYTES:
                    yield found()
                    texts, times, size = {}, {}, 0
                last = anchor
                size += len(body)
                texts[digest] = body or texts.get(digest, b"")
                times[digest] = times.get(digest, 0) + 1
        yield found()
    rows = bodies.select("anchor", "segment", "body").repartition("anchor").sortWithinPartitions("anchor")
    return map_batches(rows, run, "segment binary, runs array<long>")


def _cut(bodies: DataFrame, width: int) -> DataFrame:
    """``bodies`` cut into runs of at most ``width`` windows: whole (the segment), first (the run's
    first window in it), place (of the anchor, for the next cut), anchor, segment and body."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times: dict[bytes, int] = {}
        for batch in batches:
            out = {n: [] for n in ("whole", "first", "place", "anchor", "segment", "body")}
            rows = [batch.column(c).to_pylist() for c in ("segment", "times", "body")]
            places = batch.column("place").to_pylist()
            if places and places[0] is None:
                places = anchor_places(rows[2], batch.column("anchor").to_pylist())
            for whole, copies, body, place in zip(*rows, places):
                windows, first = len(body) - WINDOW + 1, 0
                while first < windows:
                    # Runs end where the distance from a window's start to the anchor is a multiple.
                    end = min(windows, first + (place - first) % width + 1)
                    piece = body[first:end + WINDOW - 1]
                    # What all windows of a full run have in common, so that a shorter one gets the same anchor.
                    part = (place - first) // width
                    core = place - part * width
                    shared = body[core:core - width + 1 + WINDOW]
                    digest = xxhash.xxh3_128_digest(piece)
                    key = xxhash.xxh3_64_intdigest(shared, seed=part) - (1 << 63)
                    for _ in range(min(copies, 2)):
                        n = times[digest] = times.get(digest, 0) + 1
                        mark = piece if n == 1 else b"" if n == 2 else None
                        for name, value in zip(out, (whole, first, place - first, key, digest, mark)):
                            out[name].append(value)
                    first = end
            kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out.values(), kinds)], names=[*out])

    # An empty body stands for a further copy of its segment.
    once = bodies.groupBy("anchor", "segment").agg(
        F.count("*").alias("times"), F.max("body").alias("body"), F.max("place").alias("place"))
    return map_batches(once, run, "whole binary, first long, place long, anchor long, segment binary, body binary")


def _repeats(bodies: DataFrame, widths: tuple[int, ...] = RUNS) -> DataFrame:
    """(segment, runs) of all segments with repeated windows; a segment can have several rows."""
    large = materialize(bodies.groupBy("anchor").agg(F.sum(F.length("body")).alias("size")).filter(
        F.col("size") > GROUP_BYTES).select("anchor"), "large")
    if large.isEmpty():
        return _sorted_shards(bodies)
    found = _sorted_shards(bodies.join(large, "anchor", "left_anti"))
    many = bodies.join(large, "anchor", "left_semi")
    cut = materialize(_cut(many, widths[0]), "runs")
    marked = cut.filter("body is not null").select("anchor", "segment", "body", "place")
    if widths[1:]:
        again = materialize(_repeats(marked, widths[1:]), "repeats")
    else:
        again = marked.groupBy("segment").count().filter("count > 1").select(
            "segment", F.array(F.lit(0), F.lit(1)).cast("array<long>").alias("runs"))
    return found.union(cut.select("whole", "first", "segment").distinct().join(again, "segment").select(
        F.col("whole").alias("segment"), F.transform("runs", lambda r: r + F.col("first")).alias("runs")))


def _removed(data: bytes, runs: list[int] | None) -> tuple[int, int, bytes]:
    """Number of removed bytes and of removed stretches, and the bytes that are left."""
    if not runs:
        return 0, 0, data
    # Windows first .. end - 1 cover the bytes first .. end + WINDOW - 2.
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, runs[::2], 1)
    np.add.at(change, np.array(runs[1::2]) + WINDOW - 1, -1)
    gone = np.cumsum(change[:-1]) > 0
    kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
    return len(data) - len(kept), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), kept


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans and kept (what is left).

    Every byte inside 200 bytes that also start elsewhere, in another document or the same, is
    removed, also from the first occurrence.  Passages never reach across documents.  ``kept`` is
    binary, as a cut may fall inside a character.  Null texts are empty; repeated rows are copies
    like any other; an empty table gives no rows.
    """
    with temporary_copies(docs.sparkSession):
        found = _candidates(docs)
    with temporary_copies(docs.sparkSession):
        marked = found.filter("body is not null").select("anchor", "segment", "body", F.lit(None).cast("long").alias("place"))
        repeats = materialize(_repeats(marked), "repeats", outlive=True)
    runs = found.select("k1", "k2", "start", "segment").join(repeats, "segment").select(
        "k1", "k2", F.transform("runs", lambda r: r + F.col("start")).alias("runs")).groupBy("k1", "k2").agg(
        F.flatten(F.collect_list("runs")).alias("runs"))

    def work(texts, runs):
        kept = [_removed((t or "").encode(), r) for t, r in zip(texts, runs)]
        return {"n_bytes": [len(k) + n for n, _, k in kept], "n_removed": [n for n, _, _ in kept],
                "n_spans": [s for _, s, _ in kept], "kept": [k for _, _, k in kept]}
    return map_texts(_keyed(docs).join(runs, ["k1", "k2"], "left"), lambda: work,
                     {"n_bytes": "long", "n_removed": "long", "n_spans": "long", "kept": "binary"}, given=("runs",))
