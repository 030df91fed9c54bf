"""A table with one row per key, kept in buckets of which a merge rewrites only the changed ones.

``data/<folder>/bucket=<n>`` holds the rows whose key falls into bucket n, and ``versions`` says for
every version which folder each bucket is in.  A merge writes the buckets in which a row was added,
changed or removed into a new folder and then appends the new version; the others stay where they
are.  A merge that is stopped half-way leaves a folder no version names, so readers ignore it and the
next merge starts from the last whole version.
"""

from __future__ import annotations

import os
import uuid

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 32


class KeyedTable:
    """The table under ``path``; ``schema`` is a DDL string.  ``buckets`` counts for a new table only."""

    def __init__(self, spark: SparkSession, path: str, key: str, schema: str, buckets: int = BUCKETS):
        self.spark, self.path, self.key, self.schema, self.buckets = spark, path, key, schema, buckets

    def _last_version(self) -> tuple[int, dict[int, str | None]]:
        """Number of the last version (-1 for a new table) and the folder of each bucket.

        Only missing versions mean a new table.  Any other error is raised, so a passing fault
        never starts the table over.
        """
        try:
            versions = self.spark.read.parquet(os.path.join(self.path, "versions"))
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return -1, dict.fromkeys(range(self.buckets))
        last = versions.agg(F.max("version")).first()[0]
        rows = versions.where(F.col("version") == last).collect()  # one per bucket
        return last, {r["bucket"]: r["folder"] for r in rows}

    def _rows(self, folders: dict[int, str | None]) -> DataFrame:
        paths = [os.path.join(self.path, "data", f, f"bucket={b}") for b, f in folders.items() if f]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self) -> DataFrame:
        """The rows of the last whole version."""
        version, folders = self._last_version()
        if version < 0:
            raise FileNotFoundError(f"no whole version under {self.path}")
        return self._rows(folders)

    def merge(self, fresh: DataFrame, keys: DataFrame | None = None) -> DataFrame:
        """Make the table hold the rows of ``fresh``; returns action and rows (how many).

        Actions are insert, update, delete and unchanged.  With ``keys`` (a frame with the key
        column) only rows of those keys are compared and replaced, and only their buckets are read.
        """
        version, folders = self._last_version()
        bucket = F.pmod(F.xxhash64(self.key), F.lit(len(folders))).cast("int")
        names = [c for c in self.spark.createDataFrame([], self.schema).columns if c != self.key]
        read = folders
        if keys is not None:
            keys = keys.select(self.key).distinct()
            # At most one row per bucket comes back to the driver.
            asked = {r[0] for r in keys.select(bucket).distinct().collect()}
            read = {b: f for b, f in folders.items() if b in asked}
        old = self._rows(read).select(self.key, F.struct(*names).alias("old"))
        both = old.join(fresh.select(self.key, F.struct(*names).alias("new")), self.key, "full_outer")
        if keys is not None:
            both = both.join(keys.withColumn("asked", F.lit(True)), self.key, "left").withColumn(
                "new", F.when(F.col("asked"), F.col("new")).otherwise(F.col("old")))
        action = (F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete")
                  .when(F.col("old").eqNullSafe(F.col("new")), "unchanged").otherwise("update"))
        merged = both.select(self.key, "new.*", action.alias("action"), bucket.alias("bucket")).persist(
            StorageLevel.MEMORY_AND_DISK)
        # At most four rows per bucket come back to the driver.
        counts = merged.groupBy("bucket", "action").count().collect()
        touched = sorted({r["bucket"] for r in counts if r["action"] != "unchanged"})
        if touched:
            folder = f"{version + 1}-{uuid.uuid4().hex}"
            (merged.where(F.col("bucket").isin(touched) & (F.col("action") != "delete")).drop("action")
             .repartition(len(touched), "bucket").write.partitionBy("bucket")
             .parquet(os.path.join(self.path, "data", folder)))
            filled = {r["bucket"] for r in counts if r["action"] != "delete"}
            folders = folders | {b: folder if b in filled else None for b in touched}
        if touched or version < 0:
            (self.spark.createDataFrame([(version + 1, b, f) for b, f in folders.items()],
                                        "version long, bucket int, folder string")
             .coalesce(1).write.mode("append").parquet(os.path.join(self.path, "versions")))
        merged.unpersist()
        total: dict[str, int] = {}
        for r in counts:
            total[r["action"]] = total.get(r["action"], 0) + r["count"]
        return self.spark.createDataFrame([*total.items()], "action string, rows long")
