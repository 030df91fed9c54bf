"""Completion years: when a work order, or a job's work in a category, finished.

Work is finished when nothing is scheduled after the report time, every work
order has a finished status and some work happened before the report time.
The printed reports take the greatest last date by comparing MM-dd-yyyy text
(so 12-01-2022 beats 01-15-2024); ``compare='date'`` compares real dates.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops import config
from fieldops.functions.columns import in_set, year_of_date_text
from fieldops.operators.dates import work_dates
from fieldops.operators.scope import scoped_work_orders
from fieldops.sources.tables import Tables


def completion_year_expr(rows_with_next, rows_unfinished, rows_with_last, max_last_text,
                         max_last_date, compare: str):
    if compare not in ("text", "date"):
        raise ValueError("compare must be 'text' or 'date'")
    year = (year_of_date_text(max_last_text) if compare == "text"
            else F.year(max_last_date).cast("string"))
    return F.when((rows_with_next == 0) & (rows_unfinished == 0) & (rows_with_last > 0),
                  year).otherwise(F.lit(""))


def completion_aggs(compare: str):
    """Aggregates over work-order rows carrying last_date, next_date, last_date_text
    and work_order_status_id that yield the completion year."""
    unfinished = ~in_set("work_order_status_id", config.FINISHED_STATUSES)
    return completion_year_expr(
        F.count("next_date"), F.count(F.when(unfinished, 1)), F.count("last_date"),
        F.max("last_date_text"), F.max("last_date"), compare)


def category_completion_year(t: Tables, categories: Iterable[int] = config.SURFACE,
                             as_of: _dt.datetime = config.DEFAULT_AS_OF,
                             compare: str = "text") -> DataFrame:
    """Completion year of each job's in-scope work in ``categories``, or '':
    job_id, completion_year."""
    wo = scoped_work_orders(t, categories).select("work_order_id", "job_id",
                                                  "work_order_status_id")
    rows = wo.join(work_dates(t, as_of), "work_order_id", "left")
    return rows.groupBy("job_id").agg(completion_aggs(compare).alias("completion_year"))


def work_order_completion_year(t: Tables,
                               as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Completion year of each live work order, or '': work_order_id, completion_year."""
    wo = (t.work_orders.where(F.col("deleted_at").isNull())
          .select(F.col("id").alias("work_order_id"), "work_order_status_id"))
    rows = wo.join(work_dates(t, as_of), "work_order_id", "left")
    finished = in_set("work_order_status_id", config.FINISHED_STATUSES)
    done = F.col("next_date").isNull() & finished & F.col("last_date").isNotNull()
    return rows.select("work_order_id",
                       F.when(done, F.year("last_date").cast("string"))
                       .otherwise(F.lit("")).alias("completion_year"))


def completion_year_disagreement(t: Tables,
                                 as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Jobs whose surface completion year differs between text and date comparison:
    job_id, year_text, year_date."""
    wo = scoped_work_orders(t, config.SURFACE).select("work_order_id", "job_id",
                                                      "work_order_status_id")
    rows = wo.join(work_dates(t, as_of), "work_order_id", "left")
    both = rows.groupBy("job_id").agg(completion_aggs("text").alias("year_text"),
                                      completion_aggs("date").alias("year_date"))
    return both.where(F.col("year_text") != F.col("year_date"))
