"""A table of per-work-order measures, merged on every run.

A run computes the measures and merges them into a ``KeyedTable``: rows are updated, inserted and
deleted by work order, and only the buckets in which something changed are written.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops import config
from fieldops.plans.base import work_order_measures
from fieldops.session import temporary_copies
from fieldops.sources.tables import Tables
from fieldops.streaming.keyed_table import KeyedTable

MEASURES = ("work_order_id long, job_id long, category long, labor_hours double, total_material double, "
            "act_material double, est_material double, equipment long, task_count long, "
            "last_date timestamp_ntz, next_date timestamp_ntz")


def current_measures(t: Tables, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Fresh measures of every in-scope work order (see MEASURES)."""
    m = work_order_measures(t, as_of)
    return m.select(
        "work_order_id", "job_id", "category", F.col("labor_all").alias("labor_hours"),
        F.col("total_all").alias("total_material"), F.col("act_live_all").alias("act_material"),
        F.col("est_all").alias("est_material"), "equipment",
        F.col("active_tasks").cast("long").alias("task_count"), "last_date", "next_date")


def _table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, "work_order_id", MEASURES)


def read_measures_table(spark: SparkSession, path: str) -> DataFrame:
    """The last whole version of the table at ``path``."""
    return _table(spark, path).read()


def merge_measures(t: Tables, path: str,
                   as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Merge fresh measures into the table at ``path`` by work_order_id and return
    the merge summary: action ('insert', 'update', 'delete', 'unchanged'), rows."""
    with temporary_copies(t.spark):
        return _table(t.spark, path).merge(current_measures(t, as_of))
