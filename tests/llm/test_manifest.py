"""Merkle roots and proofs against a plain tree built in one go."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from fieldops.llm.manifest import build_manifest, folded, inclusion_proofs, proof_digest, record_digest


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """The root, and the siblings of each node from the lowest level up."""
    proofs, at = [[] for _ in nodes], [*range(len(nodes))]
    while len(nodes) > 1:
        for way, i in zip(proofs, at):
            run = i - i % 8
            way += nodes[run:i] + nodes[i + 1:run + 8]
        at = [i // 8 for i in at]
        nodes = [_hash(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


def _record(*values):
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 3, "": 8, "b": 9, "é": 64}, {"a": 513, "b": 4610, "c": 65, None: 512}])
def test_roots_and_proofs(spark, sizes):
    rng = random.Random(2)
    rows = [(i, part, rng.choice(["x", "é", "", None]))
            for part, n in sizes.items() for i in [None, *rng.sample(range(10 * n), n - 1)]]
    parts = {}
    for i, part, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        parts.setdefault(part, []).append((i, _record(i, part, text)))
    order = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = {p: _tree([h for _, h in parts[p]]) for p in order}
    root, ways = _tree([trees[p][0] for p in order])
    want = {(p, i): (h, trees[p][0], root, _hash(*trees[p][1][k], *ways[order.index(p)]))
            for p in order for k, (i, h) in enumerate(parts[p])}

    df = spark.createDataFrame(rows, "id long, part string, text string").repartition(4).withColumns(
        {"leaf": record_digest("id", "part", "text"), "position": F.lit(1), "node": F.lit("clash")})
    got = inclusion_proofs(build_manifest(df, part="part", key="id")).select(
        "part", "id", "leaf", "subroot", "root", proof_digest(), folded("leaf"), folded(F.sha2(F.lit(b"other"), 256)), "node").collect()
    assert len(got) == len(rows)
    for part, i, *found, back, other, node in got:
        assert tuple(found) == want[part, i] and back == root and other != root and node == "clash"


def test_repeated_rows_and_no_rows(spark):
    schema = "id long, part string, leaf string"
    rows = [(1, "a", "x"), (1, "a", "x"), (1, "a", "w"), (None, None, "x")]
    roots = set()
    for order in (rows, rows[::-1]):
        proofs = inclusion_proofs(build_manifest(spark.createDataFrame(order, schema), part="part", key="id"))
        found = proofs.withColumn("back", folded("leaf")).collect()
        assert len(found) == 4 and all(r.back == r.root for r in found)
        roots |= {r.root for r in found}
    assert len(roots) == 1
    assert inclusion_proofs(build_manifest(spark.createDataFrame([], schema), part="part", key="id")).collect() == []
