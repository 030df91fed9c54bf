"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.session import materialize


def _smallest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that has a link; the component is its smallest node.

    ``edges`` has columns ``u`` and ``v``; loops, repeats and rows with a null are ignored.
    Alternates two steps until nothing changes: link each node's larger neighbours to its
    smallest neighbour, then its smaller ones.  Minima are partially aggregated before they are
    shuffled, but all links of one node are joined with its minimum in one task.
    Each pass is written to the shared folder; only its row count and a checksum reach the
    driver.
    """
    e = materialize(edges.filter("u <> v").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    seen = None
    while True:
        state = e.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return e.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                e.select("v", "v")).distinct()
        seen = state
        both = e.union(e.select("v", "u"))
        large = both.join(_smallest(both), "u").filter("v > u").select(
            F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        least = _smallest(large)
        small = large.join(least, "u").filter("v <> m").select(
            F.col("v").alias("u"), F.col("m").alias("v"))
        e = materialize(small.union(least).distinct(), "links")
