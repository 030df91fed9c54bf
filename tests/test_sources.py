"""Loading under the declared schemas."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fieldops.sources.schemas import FIELD_TABLES, SCHEMAS, TABLE_NAMES
from fieldops.sources.tables import SchemaMismatch, conform, load_tables, source_load


def test_every_table_loads_with_declared_types(spark, data_root):
    t = load_tables(spark, os.path.join(data_root, "odd"))
    for name in TABLE_NAMES:
        assert t[name].schema == SCHEMAS[name]


def test_missing_column_fails(spark):
    df = spark.createDataFrame([(1, "x")], "id bigint, first_name string")
    with pytest.raises(SchemaMismatch, match="last_name"):
        conform(df, "users")


def test_uncastable_type_fails(spark):
    df = spark.createDataFrame([("a", 1, "x", "y")], "id string, work_order_id int, bid string, revenue string")
    df = df.select("id", "work_order_id", "bid", "revenue", *[F.lit(None).cast(t).alias(c) for c, t in (
        ("tcd_qtr", "string"), ("tcd_year", "string"), ("created_at", "timestamp_ntz"),
        ("deleted_at", "timestamp_ntz"))])
    with pytest.raises(SchemaMismatch, match="id"):
        conform(df, "work_order_subcontractors")


def test_narrow_types_and_zoned_stamps_are_widened(spark):
    df = spark.createDataFrame([(1, 2, dt.datetime(2024, 1, 1, 8, 0))],
                               "id int, task_id int, deleted_at timestamp")
    df = df.select("id", "task_id", F.lit(None).cast("bigint").alias("user_id"),
                   F.lit(None).cast("timestamp").alias("in"), F.lit(None).cast("timestamp").alias("out"),
                   F.lit(None).cast("timestamp").alias("created_at"), "deleted_at")
    out = conform(df, "timeclock")
    assert out.schema == SCHEMAS["timeclock"]
    assert out.first()["deleted_at"] == dt.datetime(2024, 1, 1, 8, 0)


def test_source_load_counts_every_row(spark, data_root):
    path = os.path.join(data_root, "odd")
    t = load_tables(spark, path)
    got = {r["table_name"]: r["row_count"] for r in source_load(t).collect()}
    assert set(got) == set(FIELD_TABLES)
    assert got["timeclock"] == spark.read.parquet(os.path.join(path, "timeclock.parquet")).count()
