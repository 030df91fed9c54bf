"""Order of a job's work orders within a category group, and what follows from it.

Work orders are ordered by their service's order_by_category, then
order_by_service, then work order id, nulls first; the first is the *lead*.
The per-job results here are built from aggregates that Spark combines
partially before the shuffle (min_by, first appearance per service name,
top-n by group limit), so a job holding a large share of all work orders does
not put all of them into one task.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldops import config
from fieldops.functions.columns import nulls_first_key
from fieldops.operators.dates import work_dates
from fieldops.operators.scope import catalogued_work_orders, of_staged_jobs, scoped_work_orders
from fieldops.operators.specs import tcd_text
from fieldops.session import materialize
from fieldops.sources.tables import Tables


def priority_key():
    return nulls_first_key("order_by_category", "order_by_service", "work_order_id")


_LOCAL_ROW_BITS = (1 << 33) - 1


def positions_within(df: DataFrame, key: str, order: list[Column],
                     name: str = "rank") -> DataFrame:
    """``df`` with the position (1, 2, ...) of each row within its ``key`` group in
    ``order``, like ``row_number()`` over a window partitioned by ``key``, but without
    sorting a whole group in one task.

    The rows are range-partitioned and sorted on (key, order), which spreads a key
    holding a large share of all rows over many partitions, and written to the shared
    checkpoint folder so that partition boundaries stay fixed.  A row's place inside its
    partition comes from ``monotonically_increasing_id``; a small table with one row per
    (key, partition) gives how many rows of the key lie in earlier partitions.
    """
    tagged = materialize(
        df.orderBy(F.col(key).asc_nulls_first(), *order)
        .select("*", F.spark_partition_id().alias("_part"),
                F.monotonically_increasing_id().alias("_row")))
    local = F.col("_row").bitwiseAND(F.lit(_LOCAL_ROW_BITS))
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy(key, "_part")
               .agg(F.min(local).alias("_first"), F.count(F.lit(1)).alias("_n"))
               .select(key, "_part", "_first",
                       F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    return (tagged.join(offsets, [key, "_part"])
            .select(*df.columns,
                    (F.col("_before") + local - F.col("_first") + 1).cast("long").alias(name)))


def priority_order() -> list[Column]:
    """The priority order of a job's work orders, nulls first."""
    return [F.col("order_by_category").asc_nulls_first(),
            F.col("order_by_service").asc_nulls_first(),
            F.col("work_order_id").asc_nulls_first()]


def work_order_priority(t: Tables, categories: Iterable[int] = config.SURFACE) -> DataFrame:
    """Position of each in-scope work order within its job (1 is the lead):
    job_id, work_order_id, rank."""
    wo = scoped_work_orders(t, categories).select(
        "job_id", "work_order_id", "order_by_category", "order_by_service")
    return positions_within(wo, "job_id", priority_order()).select("job_id", "work_order_id",
                                                                    "rank")


def names_in_priority_order(wo: DataFrame) -> DataFrame:
    """Distinct non-null abbreviations of each job's rows in order of first appearance,
    joined by ', ' (null if none): job_id, names.

    ``wo`` needs job_id, abbreviation, order_by_category, order_by_service,
    work_order_id.  Rows are first reduced to one per (job, abbreviation), which is
    bounded by the service catalogue.
    """
    first = (wo.groupBy("job_id", "abbreviation")
             .agg(F.min(priority_key()).alias("k")))
    entry = F.when(F.col("abbreviation").isNotNull(), F.struct("k", "abbreviation"))
    per_job = first.groupBy("job_id").agg(F.sort_array(F.collect_list(entry)).alias("e"))
    names = F.array_join(F.transform("e", lambda x: x["abbreviation"]), ", ")
    return per_job.select("job_id", F.when(F.size("e") > 0, names).alias("names"))


def service_names(t: Tables, categories: Iterable[int] = config.SURFACE) -> DataFrame:
    """Comma-separated service abbreviations of a job's in-scope work orders in
    ``categories``, in priority order: job_id, names."""
    return of_staged_jobs(t, names_in_priority_order(catalogued_work_orders(t, categories)))


def smallest_ids(rows: DataFrame, n: int, key: str = "job_id",
                 value: str = "work_order_id") -> DataFrame:
    """The ``n`` smallest values per key as text slots id_1..id_n (null past the end).

    Duplicate rows fill several slots.  The row_number filter is planned as a
    group limit, applied on each partition before the shuffle.
    """
    w = Window.partitionBy(key).orderBy(F.col(value).asc())
    top = (rows.select(key, value).withColumn("rn", F.row_number().over(w))
           .where(F.col("rn") <= n))
    per = top.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("rn", value))).alias("s"))
    return per.select(key, *[F.get(F.col("s"), i)[value].cast("string").alias(f"id_{i + 1}")
                             for i in range(n)])


# Ids are joined into text by blocks of this many consecutive ids before a job's blocks meet.
_ID_BLOCK = 10_000


def id_lists(rows: DataFrame) -> DataFrame:
    """All work order ids of each job, ascending, joined by ', ': job_id, id_list."""
    block = F.floor(F.col("work_order_id") / _ID_BLOCK)
    blocks = rows.groupBy("job_id", block.alias("block")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("work_order_id")),
                                 lambda x: x.cast("string")), ", ").alias("ids"))
    return blocks.groupBy("job_id").agg(F.array_join(F.transform(
        F.sort_array(F.collect_list(F.struct("block", "ids"))), lambda b: b["ids"]), ", ").alias("id_list"))


def work_order_ids(t: Tables, categories: Iterable[int] = config.SURFACE,
                   slots: int = 3) -> DataFrame:
    """In-scope work order ids of each job as text: id_1..id_4 (the ``slots``
    smallest, later slots null) and id_list (all, ascending, joined by ', ')."""
    if slots not in (3, 4):
        raise ValueError("slots must be 3 or 4")
    wo = catalogued_work_orders(t, categories).select("job_id", "work_order_id")
    slot_cols = of_staged_jobs(t, smallest_ids(wo, slots))
    for i in range(slots + 1, 5):
        slot_cols = slot_cols.withColumn(f"id_{i}", F.lit(None).cast("string"))
    return slot_cols.join(id_lists(wo), "job_id").select(
        "job_id", "id_1", "id_2", "id_3", "id_4", "id_list")


def lead_per_job(wo: DataFrame) -> DataFrame:
    """The lead work order of each job: job_id, lead_work_order_id (min_by, no window)."""
    return (wo.groupBy("job_id")
            .agg(F.min_by("work_order_id", priority_key()).alias("lead_work_order_id")))


def newest_spec_tcd_any(t: Tables) -> DataFrame:
    """TCD label of each work order's newest spec row, deleted rows included:
    work_order_id, tcd."""
    s = t.work_order_services_json
    key = F.struct(F.col("updated_at").isNotNull(), F.col("updated_at"), F.col("id"))
    return (s.groupBy("work_order_id").agg(F.max_by("fields", key).alias("fields"))
            .select("work_order_id", tcd_text("fields").alias("tcd")))


def lead_work_order(t: Tables, categories: Iterable[int] = config.SURFACE,
                    as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Status, target completion and work dates of each job's lead work order:
    job_id, lead_work_order_id, status_name, tcd, last_text, next_text."""
    wo = catalogued_work_orders(t, categories)
    lead = of_staged_jobs(t, lead_per_job(wo))
    attrs = wo.select(F.col("work_order_id").alias("lead_work_order_id"), "work_order_status_id")
    statuses = t.work_order_statuses.select(
        F.col("id").alias("work_order_status_id"), F.col("name").alias("status_name"))
    dates = work_dates(t, as_of).select(F.col("work_order_id").alias("lead_work_order_id"),
                                        "last_date_text", "next_date_text")
    tcd = newest_spec_tcd_any(t).withColumnRenamed("work_order_id", "lead_work_order_id")
    return (lead.join(attrs, "lead_work_order_id", "inner")
            .join(statuses, "work_order_status_id", "left")
            .join(tcd, "lead_work_order_id", "left")
            .join(dates, "lead_work_order_id", "left")
            .select("job_id", "lead_work_order_id", "status_name", "tcd",
                    F.coalesce("last_date_text", F.lit(config.NO_LAST_DATE)).alias("last_text"),
                    F.coalesce("next_date_text", F.lit(config.NO_NEXT_DATE)).alias("next_text")))
