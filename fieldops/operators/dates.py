"""Last and next work dates of each work order relative to the report time."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.functions.columns import date_text
from fieldops.sources.tables import Tables


def _as_of(as_of: _dt.datetime):
    return F.lit(as_of).cast("timestamp_ntz")


def work_dates(t: Tables, as_of: _dt.datetime) -> DataFrame:
    """Per work order with a dated task: last_date (greatest date before ``as_of``) and
    next_date (least date after it), each null when there is none.

    Cancelled tasks count; a task dated exactly at ``as_of`` is in neither.
    Only work orders present in ``work_orders`` (deleted or not) are kept.
    """
    a = _as_of(as_of)
    d = F.col("date")
    per_wo = (t.tasks.where(d.isNotNull() & (d != a))
              .groupBy("work_order_id")
              .agg(F.max(F.when(d < a, d)).alias("last_date"),
                   F.min(F.when(d > a, d)).alias("next_date")))
    known = t.work_orders.select(F.col("id").alias("work_order_id"))
    return (per_wo.join(known, "work_order_id", "left_semi")
            .withColumn("last_date_text", date_text("last_date"))
            .withColumn("next_date_text", date_text("next_date")))


def next_work_date(t: Tables, as_of: _dt.datetime) -> DataFrame:
    """Earliest task date after ``as_of`` per work order, with its MM-dd-yyyy text."""
    return (work_dates(t, as_of).where(F.col("next_date").isNotNull())
            .select("work_order_id", "next_date", "next_date_text"))


def last_work_date(t: Tables, as_of: _dt.datetime) -> DataFrame:
    """Latest task date before ``as_of`` per work order, with its MM-dd-yyyy text."""
    return (work_dates(t, as_of).where(F.col("last_date").isNotNull())
            .select("work_order_id", "last_date", "last_date_text"))
