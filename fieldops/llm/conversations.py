"""Prefix trie of conversations: which opening turns they share, and what sharing them saves.

Identical conversations collapse into one weighted sequence first, so a conversation repeated a
million times costs one.  Every node of the trie is a distinct run of opening turns, named by a
digest; the sequences' prefixes, weighted and added up by Spark, are the nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldops.llm.texts import map_batches
from fieldops.session import materialize


class PrefixTrie(NamedTuple):
    """``nodes``: node (a digest), conv_id (smallest member), depth, parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens.  ``ends``: node, first, conv_ids (ascending): the
    conversations that end at a node, in short parts ordered by ``first``."""

    nodes: DataFrame
    ends: DataFrame


def gather_turns(turns: DataFrame) -> DataFrame:
    """One row per conv_id with its ``turns``, an array of (role, text).

    Turns are ordered by turn number, null first; equal numbers by role and text.  A null role or
    text is empty.  Repeated rows are repeated turns.
    """
    said = F.struct("turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def _prefixes(turns: list[dict]) -> tuple[list[bytes], list[int]]:
    """Digest and number of words in the last text of each prefix, the empty one first."""
    digests, words = [b"\0" * 16], [0]
    for turn in turns:
        role, text = ((turn[c] or "").encode() for c in ("role", "text"))
        said = b"%b%d:%b%b" % (digests[-1], len(role), role, text)
        digests.append(hashlib.blake2b(said, digest_size=16).digest())
        words.append(len(text.split()))  # bytes split at ASCII white space only
    return digests, words


def _paths(conversations: DataFrame) -> DataFrame:
    """conv_id, sequence (digest of all turns), path and words (one entry per prefix)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_prefixes(t or []) for t in batch.column("turns").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array([p[-1] for p, _ in found], pa.binary()),
                 pa.array([p for p, _ in found], pa.list_(pa.binary())),
                 pa.array([w for _, w in found], pa.list_(pa.int64()))],
                names=["conv_id", "sequence", "path", "words"])
    kind = conversations.schema["conv_id"].dataType.simpleString()
    return map_batches(conversations.select("conv_id", "turns"), run,
                       f"conv_id {kind}, sequence binary, path array<binary>, words array<long>")


def _end_lists(paths: DataFrame) -> DataFrame:
    """Each sequence's conversations in ascending order: node, first, conv_ids.

    Sorting by range spreads a sequence that very many conversations share over many tasks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, ids = batch.column("sequence"), batch.column("conv_id")
            names = np.array(nodes.to_pylist(), object)
            starts = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]])) if len(names) else []
            ends = np.append(starts, len(names)).astype(np.int32)
            first = pa.array(ends[:-1])
            yield pa.RecordBatch.from_arrays(
                [nodes.take(first), ids.take(first), pa.ListArray.from_arrays(pa.array(ends), ids)],
                names=["node", "first", "conv_ids"])
    kind = paths.schema["conv_id"].dataType.simpleString()
    ordered = paths.select("sequence", "conv_id").repartitionByRange("sequence", "conv_id").sortWithinPartitions(
        "sequence", "conv_id")
    return map_batches(ordered, run, f"node binary, first {kind}, conv_ids array<{kind}>")


def prefix_trie(conversations: DataFrame) -> PrefixTrie:
    """The trie of ``conversations`` (conv_id, unique, and turns, as ``gather_turns`` gives them).

    The root, depth 0, stands for no turns; conversations without turns (also null) end there.
    ``n_leaves`` counts childless nodes at or below a node, and ``saved_tokens`` the words that need
    not be read again if each node below (itself included) is processed once, not once for each
    conversation.  Other columns are ignored.  No conversations give no nodes.
    """
    paths = materialize(_paths(conversations), "paths")
    sequences = materialize(paths.groupBy("sequence").agg(
        F.count("*").alias("weight"), F.min("conv_id").alias("conv_id"),
        F.first("path").alias("path"), F.first("words").alias("words")), "sequences")

    # A sequence that some other one continues is no leaf.
    continued = materialize(sequences.select(
        F.explode(F.slice("path", 1, F.size("path") - 1)).alias("sequence")).distinct(), "continued")
    leaves = sequences.join(continued, "sequence", "left_anti").withColumn("leaves", F.lit(1))
    inner = sequences.join(continued, "sequence", "left_semi").withColumn("leaves", F.lit(0))
    steps = leaves.union(inner).select(
        "sequence", "weight", "conv_id", "leaves", "path", F.posexplode(F.arrays_zip("path", "words"))).select(
        F.col("col.path").alias("node"), F.col("pos").cast("long").alias("depth"),
        F.when(F.col("pos") > 0, F.get("path", F.col("pos") - 1)).alias("parent"),
        F.col("col.words").alias("words"), "weight", "conv_id", "leaves",
        F.when(F.col("leaves") == 1, F.col("sequence")).alias("owner"))
    nodes = materialize(steps.groupBy("node", "depth", "parent", "words").agg(
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"),
        F.sum("leaves").alias("n_leaves"), F.min("owner").alias("owner")), "nodes")

    # Each node's saving is entered once, on the path of one leaf below it.  Summed up from that
    # leaf, it reaches all nodes above.
    saving = nodes.select(F.col("owner").alias("sequence"), "depth", F.lit(None).cast("binary").alias("node"),
                          ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    along = leaves.select("sequence", F.posexplode("path").alias("depth", "node")).select(
        "sequence", F.col("depth").cast("long"), "node", F.lit(0).cast("long").alias("saved"))
    below = Window.partitionBy("sequence").orderBy(F.desc("depth"))  # includes equal depths
    saved = saving.union(along).withColumn("saved", F.sum("saved").over(below)).filter("node is not null").groupBy(
        "node").agg(F.sum("saved").alias("saved_tokens"))

    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"))
    # Written, so that Spark can split the join at a node with very many children.
    parents = materialize(nodes.join(children, "node", "left_semi").select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parents")
    whole = nodes.join(parents, "parent", "left").join(children, "node", "left").join(saved, "node").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens")
    return PrefixTrie(whole, _end_lists(paths))


def end_digests(ends: DataFrame) -> DataFrame:
    """node, ends_sha256: SHA-256 of each node's ending conversation ids, comma-joined.

    A digest is sequential by nature, so the parts of one list are read in order by one task, one
    part at a time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = digest = None
        for batch in batches:
            done = []
            for name, ids in zip(batch.column("node").to_pylist(), batch.column("conv_ids")):
                text = ",".join(map(str, ids.values.to_pylist())).encode()
                if name == node:
                    digest.update(b"," + text)
                else:
                    if digest:
                        done.append((node, digest.hexdigest()))
                    node, digest = name, hashlib.sha256(text)
            yield _digest_rows(done)
        if digest:
            yield _digest_rows([(node, digest.hexdigest())])
    return map_batches(ends.repartition("node").sortWithinPartitions("node", "first").select("node", "conv_ids"), run,
                       "node binary, ends_sha256 string")


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([n for n, _ in rows], pa.binary()),
                                       pa.array([d for _, d in rows], pa.string())], names=["node", "ends_sha256"])
