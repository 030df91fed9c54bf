"""Near-duplicate documents by SimHash fingerprints and a range join on segment bit counts."""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.llm.components import connected_components
from fieldops.llm.texts import map_texts
from fieldops.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# The 64 bits form 32 segments of two bits.  Their bit counts are a point of a grid whose
# Manhattan distance never exceeds the number of differing bits.  The segments are dealt to
# GROUPS groups: points at most two apart agree wholly in all groups but two.
GROUPS = 6
# Cells with more fingerprints than this are linked through one-bit neighbours, not by pairs.
PAIRED_CELL = 24

_BLOCK = 1 << 16  # shingles counted at a time, which bounds the memory of a very long text


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a whole text as a signed 64-bit integer (0 without words).

    A-Z are lower-cased, words are runs of characters other than ASCII white space, and a
    bit is set if more than half of the shingles' XXH64 hashes have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words), initial=0))
    n = max(1, len(words) - shingle_words + 1)
    last = ends[min(shingle_words, len(words)):]
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_digest
    for at in range(0, n, _BLOCK):
        hashes = b"".join([digest(joined[a:b - 1], HASH_SEED)
                           for a, b in zip(ends[at:min(n, at + _BLOCK)], last[at:at + _BLOCK])])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) for every row of ``docs``."""
    return map_texts(docs, lambda: lambda texts: {"fp": [fingerprint(t, shingle_words) for t in texts]},
                     {"fp": "long"})


def _cells(fps: DataFrame) -> DataFrame:
    """Each fingerprint with every grid cell that a fingerprint two bits away may share."""
    # Bit counts of all segments at once: of a segment's bits, "and" is its twos, "xor" its ones.
    low, high = F.col("fp"), F.shiftrightunsigned("fp", 1)
    even = F.lit(0x5555555555555555)
    counts = F.shiftleft(low.bitwiseAND(high).bitwiseAND(even), 1).bitwiseOR(
        low.bitwiseXOR(high).bitwiseAND(even))
    groups = [sum(3 << 2 * s for s in range(g, 32, GROUPS)) for g in range(GROUPS)]
    masks = [sum(c) for c in combinations(groups, GROUPS - MAX_DISTANCE)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return fps.select("fp", F.explode(F.array(*[
        F.struct(F.lit(i).alias("grid"), counts.bitwiseAND(F.lit(m)).alias("point"))
        for i, m in enumerate(signed)])).alias("c")).select("fp", "c.grid", "c.point")


def close_fingerprints(fps: DataFrame) -> DataFrame:
    """Links (u, v) that connect all distinct fingerprints at most two bits apart.

    Fingerprints that share a small cell are compared pair by pair, exactly.  Those of a large
    cell (thousands of near copies) are linked through the values one bit away from them: two
    fingerprints are at most two bits apart if and only if they share such a value or one of
    them is it, and no value has more than 65 of them.  Links found that way may form a star
    instead of all pairs; they connect the same fingerprints.
    """
    cells = _cells(fps)
    sizes = cells.groupBy("grid", "point").count().filter("count > 1")
    shared = materialize(cells.join(sizes, ["grid", "point"]), "cells")
    few = shared.filter(F.col("count") <= PAIRED_CELL)
    pairs = few.select("grid", "point", F.col("fp").alias("u")).join(
        few.select("grid", "point", F.col("fp").alias("v")), ["grid", "point"]).filter(
        (F.col("u") < F.col("v"))
        & (F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= MAX_DISTANCE)).select("u", "v")
    flips = [0] + [1 << b if b < 63 else -(1 << 63) for b in range(64)]
    near = shared.filter(F.col("count") > PAIRED_CELL).select("fp").distinct().select(
        "fp", F.explode(F.array(*[F.col("fp").bitwiseXOR(F.lit(f)) for f in flips])).alias("hub"))
    stars = near.groupBy("hub").agg(F.collect_list("fp").alias("fps")).filter("size(fps) > 1").select(
        F.array_min("fps").alias("u"), F.explode("fps").alias("v")).filter("u <> v")
    return pairs.union(stars)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents whose fingerprints differ in at most two bits are linked; ``component_id`` is the
    smallest ``doc_id`` reachable over links.  Null and empty texts have fingerprint zero and
    link like any other.  Repeated rows are all returned.  A row without ``doc_id`` takes part;
    its component is null only if no row of the group has an id.  An empty table gives no rows.
    """
    rows = materialize(fingerprints(docs, shingle_words), "fingerprints")
    distinct = materialize(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct")
    comp = connected_components(close_fingerprints(distinct))
    grouped = distinct.join(comp.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = materialize(grouped.join(smallest, "component").select("fp", "component_id"), "groups")
    return rows.join(named, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: that with the smallest id.

    Rows that repeat its id are reduced to one; rows without an id are kept.
    """
    groups = near_duplicates(docs.select("doc_id", "text"), shingle_words)
    first = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    kept = docs.join(first, docs["doc_id"] == first["kept_id"], "left_semi").dropDuplicates(["doc_id"])
    return kept.union(docs.filter(docs["doc_id"].isNull()))
