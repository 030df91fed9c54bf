"""Loading the source tables under their declared schemas.

``load_tables`` reads one Parquet file (or folder) per table from a directory
and casts every declared column to its declared type.  A missing column or a
column whose stored type cannot be converted fails the load at once, before any
report is planned.  Nothing is filtered or deduplicated at load: deleted rows,
repeated rows and dangling references are all kept, and each measure applies
its own rules.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldops.sources.schemas import FIELD_TABLES, SCHEMAS, TABLE_NAMES

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
            T.DoubleType, T.DecimalType)


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or stores it in an unusable type."""


def _castable(src: T.DataType, dst: T.DataType) -> bool:
    if src == dst:
        return True
    if isinstance(dst, (T.LongType, T.DoubleType)):
        return isinstance(src, _NUMERIC)
    if isinstance(dst, T.TimestampNTZType):
        return isinstance(src, (T.TimestampType, T.DateType))
    if isinstance(dst, T.StringType):
        return isinstance(src, (T.StringType, T.VarcharType, T.CharType))
    return False


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of table ``name`` from ``df``, cast to their types.

    A zoned timestamp is converted to the wall-clock time of the session zone,
    which is how zone-less local times are read from stores that lack the type.
    """
    schema = SCHEMAS[name]
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for fld in schema.fields:
        if fld.name not in have:
            raise SchemaMismatch(f"{name}: missing column {fld.name!r}")
        src = have[fld.name]
        if not _castable(src, fld.dataType):
            raise SchemaMismatch(
                f"{name}.{fld.name}: stored as {src.simpleString()}, "
                f"declared {fld.dataType.simpleString()}")
        c = F.col(f"`{fld.name}`")
        cols.append((c if src == fld.dataType else c.cast(fld.dataType)).alias(fld.name))
    return df.select(*cols)


class Tables(Mapping):
    """The source tables of one data set, each a conformed DataFrame.

    Tables are read lazily on first access.  ``Tables.from_frames`` wraps
    DataFrames that a caller already has (for example catalog tables or test
    rows); they are conformed the same way.
    """

    def __init__(self, spark: SparkSession, reader):
        self.spark = spark
        # A document that repeats a key is valid; by default Spark's parser refuses it.
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
        self._reader = reader
        self._cache: dict[str, DataFrame] = {}

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> "Tables":
        return cls(spark, lambda name: frames[name])

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(name)
        if name not in self._cache:
            self._cache[name] = conform(self._reader(name), name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def __iter__(self):
        return iter(TABLE_NAMES)

    def __len__(self) -> int:
        return len(TABLE_NAMES)


def load_tables(spark: SparkSession, path: str, fmt: str = "parquet") -> Tables:
    """Tables stored as ``<path>/<table>.parquet`` (files or folders)."""

    def read(name: str) -> DataFrame:
        return spark.read.format(fmt).load(os.path.join(path, f"{name}.{fmt}"))

    return Tables(spark, read)


def source_load(t: Tables) -> DataFrame:
    """Row count of every field-operations table, read whole under its declared schema."""
    parts = [t[name].groupBy().agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name in FIELD_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
