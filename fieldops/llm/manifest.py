"""Merkle manifest of a data set: one digest for all rows, and a short proof for each.

The rows' digests are the leaves of one tree per part of the data set; the parts' roots are the
leaves of another.  Runs of FANOUT nodes become one node of the next level.  Only every few levels
are written, as blocks that each hold the lowest level of one aligned subtree.  What lies between is
computed again from a block when a proof needs it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldops.llm.texts import map_batches
from fieldops.operators.ranking import positions_within
from fieldops.session import materialize

FANOUT = 8
STORED_EVERY = 3  # levels from one written level to the next
BLOCK = FANOUT ** STORED_EVERY


class Manifest(NamedTuple):
    """``tiers`` are the written levels of the parts' trees, lowest first, and ``top`` those of the
    tree over the parts: rows of part, block and nodes, an array of (position, node, row)."""

    tiers: list[DataFrame]
    top: list[DataFrame]
    root: DataFrame  # one row: root


def record_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row's values, each with its length in bytes, so that no two rows read alike."""
    def framed(c):
        text = (F.col(c) if isinstance(c, str) else c).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(framed, columns)).cast("binary"), 256)


def _levels(nodes: list[str]) -> list[list[str]]:
    """All levels of the subtree over ``nodes``, up to the one that has a single node."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[i:i + FANOUT]).encode()).hexdigest()
                       for i in range(0, len(below), FANOUT)])
    return levels


def _block_levels(block: int, nodes: list[str]) -> list[list[str]]:
    """The levels of a block; a last block of few nodes rises as far as the full ones before it."""
    levels = _levels(nodes)
    while block and len(levels) <= STORED_EVERY:
        levels.append([hashlib.sha256(levels[-1][0].encode()).hexdigest()])
    return levels


def _blocks(nodes: DataFrame) -> DataFrame:
    """Written blocks of ``nodes`` (part, position, node, row)."""
    return materialize(nodes.groupBy("part", F.expr(f"position div {BLOCK}").alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("position", "node", "row"))).alias("nodes")), "manifest")


def _tops(blocks: DataFrame) -> DataFrame:
    """The node at the top of each block: part, position, node, row (null)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tops = [_block_levels(b, n)[-1][0]
                    for b, n in zip(batch.column("block").to_pylist(), batch.column("nodes").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("part"), batch.column("block"), pa.array(tops, pa.string())],
                                             names=["part", "position", "node"])
    hashes = blocks.select("part", "block", F.col("nodes.node").alias("nodes"))
    return map_batches(hashes, run, "part string, position long, node string").withColumn("row", F.lit(None).cast("int"))


def _tree(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Written levels of the trees over ``nodes``, and one root per part."""
    tiers = []
    while True:
        tiers.append(_blocks(nodes))
        nodes = _tops(tiers[-1])
        if not tiers[-1].agg(F.max("block")).first()[0]:
            return tiers, materialize(nodes, "roots")


def _placed(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with their position, from 0, within their part."""
    return positions_within(rows, "part", order, "at").withColumn("position", F.col("at") - 1).drop("at")


def build_manifest(leaves: DataFrame, part: str, key: str, leaf: str = "leaf") -> Manifest:
    """The manifest of ``leaves``: a row per record with its digest in column ``leaf``.

    Every value of ``part`` has its own tree, its leaves in the order of ``key``, null first; equal
    keys are ordered by digest, so repeated rows give the same root in any order.  Parts follow
    each other bytewise, null first.  All columns are kept and come back with the proofs; they must
    be of types that can be sorted.  No leaves give no root.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit(""))
    rows = materialize(leaves.select(named.alias("part"), F.col(leaf).alias("node"),
                                     F.struct(*(F.col(f"`{c}`") for c in leaves.columns)).alias("row")), "leaves")
    tiers, roots = _tree(_placed(rows, [F.col(f"row.`{key}`").asc_nulls_first(), F.col("node")]))
    parts = roots.select(F.lit("").alias("part"), "node", F.col("part").alias("row"))
    top, root = _tree(_placed(parts, [F.col("row")]))
    return Manifest(tiers, top, root.select(F.col("node").alias("root")))


_STEPS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def _extracted(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """part, position, node, row, steps and roots of every lowest node of the trees in ``tiers``.

    ``above`` has for each part's top (position 0) the steps that lead on from there, and the
    ``roots`` (a struct) to hand down.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                nodes = batch.column("nodes").slice(i, 1).flatten()
                levels = _block_levels(batch.column("block")[i].as_py(), nodes.field("node").to_pylist())
                ways = [batch.column("steps")[i].as_py()]  # of the nodes of one level, from the top down
                for level in reversed(levels[:-1]):
                    runs = [j - j % FANOUT for j in range(len(level))]
                    ways = [[{"before": "".join(level[r:j]), "after": "".join(level[j + 1:r + FANOUT])}, *ways[r // FANOUT]]
                            for j, r in enumerate(runs)]
                again = pa.array([i] * len(nodes), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("part").take(again), *(nodes.field(n) for n in ("position", "node", "row")),
                     pa.array(ways, _STEPS), batch.column("roots").take(again)],
                    names=["part", "position", "node", "row", "steps", "roots"])

    for blocks in reversed(tiers):
        above = above.select("part", F.col("position").alias("block"), "steps", "roots")
        row, roots = blocks.schema["nodes"].dataType.elementType["row"], above.schema["roots"]
        above = map_batches(blocks.join(above, ["part", "block"]), run, (
            f"part string, position long, node string, row {row.dataType.simpleString()}, "
            f"steps array<struct<before: string, after: string>>, roots {roots.dataType.simpleString()}"))
    return above


def inclusion_proofs(manifest: Manifest) -> DataFrame:
    """The rows the manifest was built from, each with ``subroot``, ``root`` and ``proof``.

    ``proof`` leads from the leaf to the root: for each level the digests that stand before and
    after the node in its run, joined.  Missing levels are computed block by block and let go.
    """
    start = manifest.root.select(
        F.lit("").alias("part"), F.lit(0).cast("long").alias("position"),
        F.expr("cast(array() as array<struct<before: string, after: string>>)").alias("steps"),
        F.struct("root").alias("roots"))
    parts = _extracted(manifest.top, start).select(
        F.col("row").alias("part"), F.lit(0).cast("long").alias("position"), "steps",
        F.struct(F.col("node").alias("subroot"), "roots.root").alias("roots"))
    return _extracted(manifest.tiers, parts).select("row.*", "roots.*", F.col("steps").alias("proof"))


def folded(leaf: str | Column, proof: str | Column = "proof") -> Column:
    """The root that ``leaf`` leads to by its proof; it equals the manifest's if the row is unchanged."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]).cast("binary"), 256))


def proof_digest(proof: str | Column = "proof") -> Column:
    """SHA-256 of all digests of a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), "").cast("binary"), 256)
