"""Spark session settings and the shared folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

# Settings the reports rely on: UTC so zone-less timestamps never shift,
# adaptive execution for runtime join choice, partition coalescing and skew
# splitting.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "fieldops",
                  shuffle_partitions: int | None = None, **conf) -> SparkSession:
    """A session with the settings above (plus ``conf``)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**SESSION_CONF, **conf}.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint directory.

    Written tables and stream checkpoints live under ``spark.checkpoint.dir`` (or the
    context's checkpoint directory) so that every executor, and a restarted job, sees
    them.  When neither is set and Spark runs in local mode, a fresh local folder is
    created and registered as the context's checkpoint directory; on a cluster an
    absent setting is an error rather than a silent machine-local path.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="fieldops-")
        spark.sparkContext.setCheckpointDir(base)
    return os.path.join(base, *parts)


# Folders that ``materialize`` wrote for each open block of ``temporary_copies``, the innermost last.
_copies: ContextVar[tuple[list[str], ...]] = ContextVar("copies", default=())


@contextmanager
def temporary_copies(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``materialize`` writes inside this block when it ends.

    Whatever is computed from them must be written (or collected) before the end.  Each block
    removes its own copies only, so reports that run at the same time in other threads, and an
    enclosing block whose copies this one reads, lose nothing.
    """
    mine: list[str] = []
    token = _copies.set((*_copies.get(), mine))
    try:
        yield
    finally:
        _copies.reset(token)
        for path in mine:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df, name: str = "table", outlive: bool = False, bucket_by: str | None = None):
    """Write ``df`` as Parquet under the shared checkpoint folder and return a DataFrame
    reading it.

    This cuts the lineage: consumers read the written rows, so a lost executor does not
    force a recomputation from the source tables, a result used by several branches of
    one plan is computed once, and each consumer reads only the columns it needs.
    Every call writes a new folder; nothing is overwritten.  Inside ``temporary_copies`` the
    folder goes when that block ends; with ``outlive``, when the block around it ends.  Rows written
    with ``bucket_by`` need not be moved again to be grouped or joined by that column.
    """
    spark = df.sparkSession
    key = uuid.uuid4().hex
    path = shared_dir(spark, "fieldops", "materialized", f"{name}-{key}")
    blocks = _copies.get()[:-1] if outlive else _copies.get()
    if blocks:
        blocks[-1].append(path)
    if bucket_by:
        # Only a table's entry in the catalog knows its buckets.  Dropping it leaves the files in place.
        table, buckets = f"{name}_{key}", int(spark.conf.get("spark.sql.shuffle.partitions"))
        df.write.bucketBy(buckets, bucket_by).option("path", path).format("parquet").saveAsTable(table)
        rows = spark.table(table)
        spark.sql(f"DROP TABLE {table}")
        return rows
    df.write.parquet(path)
    return spark.read.parquet(path)
