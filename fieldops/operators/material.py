"""Material quantities per work order: placed, total and measured locations."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.functions.columns import exact_sum, is_active_task, round_half_away
from fieldops.operators.scope import scoped_work_orders, services
from fieldops.sources.tables import Tables


def _task_work_orders(t: Tables) -> DataFrame:
    return t.tasks.select(F.col("id").alias("task_id"), "work_order_id", "task_status_id",
                          "material_complete", "date")


def completed_material_variants(t: Tables, until: _dt.datetime | None = None) -> DataFrame:
    """Placed material of the service's own material on completed tasks, per work
    order (deleted or not), in every variant the reports use, from one pass.

    Columns: work_order_id, and for each variant v in live_all, live_active,
    deleted_all, deleted_active: act_<v> (rounded sum, null if every actual is
    null) and n_<v> (number of counted rows).  With ``until``, tasks dated later are left out.
    """
    live = F.col("deleted_at").isNull()
    per_task = (t.task_material
                .groupBy("task_id", "material_id")
                .agg(exact_sum(F.when(live, F.col("actual"))).alias("live_sum"),
                     F.count(F.when(live, 1)).alias("live_n"),
                     exact_sum(F.when(~live, F.col("actual"))).alias("del_sum"),
                     F.count(F.when(~live, 1)).alias("del_n")))
    counted = F.col("material_complete").isNotNull()
    if until is not None:
        counted &= F.coalesce(F.col("date") <= F.lit(until).cast("timestamp_ntz"), F.lit(True))
    tasks = (_task_work_orders(t).where(counted)
             .withColumn("active", is_active_task("task_status_id")))
    wo = t.work_orders.select(F.col("id").alias("work_order_id"), "service_id")
    svc = services(t).select("service_id", F.col("material_id").alias("service_material_id"))
    rows = (per_task.join(tasks, "task_id", "inner")
            .join(wo, "work_order_id", "inner")
            .join(svc, "service_id", "inner")
            .where(F.col("material_id") == F.col("service_material_id")))
    act = F.col("active")
    aggs = []
    for v, s_col, n_col, cond in (("live_all", "live_sum", "live_n", F.lit(True)),
                                  ("live_active", "live_sum", "live_n", act),
                                  ("deleted_all", "del_sum", "del_n", F.lit(True)),
                                  ("deleted_active", "del_sum", "del_n", act)):
        aggs += [round_half_away(exact_sum(F.when(cond, F.col(s_col))), 0).alias(f"act_{v}"),
                 F.sum(F.when(cond, F.col(n_col))).alias(f"n_{v}")]
    return rows.groupBy("work_order_id").agg(*aggs)


def completed_material(t: Tables, rows: str = "live", active_only: bool = False,
                       until: _dt.datetime | None = None) -> DataFrame:
    """Material placed on completed tasks that is the service's own material:
    work_order_id, act_material (sum of actual, rounded half away from zero).

    ``rows`` is 'live' (deleted_at null) or 'deleted'.  Work orders are taken
    whether deleted or not, with no job condition.  Null when every actual is null.
    With ``until``, tasks dated later are left out.
    """
    if rows not in ("live", "deleted"):
        raise ValueError("rows must be 'live' or 'deleted'")
    v = f"{rows}_{'active' if active_only else 'all'}"
    return (completed_material_variants(t, until).where(F.col(f"n_{v}") > 0)
            .select("work_order_id", F.col(f"act_{v}").alias("act_material")))


def material_per_task(t: Tables) -> DataFrame:
    """Live material rows summed per task: task_id, total (null actual as 0), total_set
    (rows with actual set; null if none)."""
    return (t.task_material.where(F.col("deleted_at").isNull())
            .groupBy("task_id")
            .agg(exact_sum(F.coalesce(F.col("actual"), F.lit(0.0))).alias("total"),
                 exact_sum("actual").alias("total_set")))


def material_per_work_order(t: Tables) -> DataFrame:
    """Live material rows summed per work order in the variants the reports use.

    Columns: work_order_id, total_all (null actual as 0, all tasks),
    total_active (same, active tasks; null without an active task),
    total_active_set (active tasks, rows with actual set; null if none),
    has_active.
    """
    act = is_active_task("task_status_id")
    return (material_per_task(t).join(_task_work_orders(t), "task_id", "inner")
            .groupBy("work_order_id")
            .agg(exact_sum("total").alias("total_all"),
                 exact_sum(F.when(act, F.col("total"))).alias("total_active"),
                 exact_sum(F.when(act, F.col("total_set"))).alias("total_active_set"),
                 F.max(act).alias("has_active")))


def total_material(t: Tables, active_only: bool = False) -> DataFrame:
    """Unrounded sum of actual (null as 0) over live material rows of any material,
    per in-scope work order: job_id, work_order_id, total_material."""
    per_wo = material_per_work_order(t)
    if active_only:
        per_wo = per_wo.where(F.col("has_active")).withColumn("v", F.col("total_active"))
    else:
        per_wo = per_wo.withColumn("v", F.col("total_all"))
    scope = scoped_work_orders(t).select("work_order_id", "job_id")
    return (per_wo.join(scope, "work_order_id", "inner")
            .select("job_id", "work_order_id", F.col("v").alias("total_material")))


def locations_per_task(t: Tables) -> DataFrame:
    """Measured square feet and gallons per task, the manager's override first, else the
    measured value, else 0 (chosen per row): task_id, sq, gal."""
    return (t.task_locations.where(F.col("deleted_at").isNull())
            .groupBy("task_id")
            .agg(exact_sum(F.coalesce("pm_sq_ft", "sq_ft", F.lit(0.0))).alias("sq"),
                 exact_sum(F.coalesce("pm_gallons", "gallons", F.lit(0.0))).alias("gal")))


def adjusted_location_totals(t: Tables) -> DataFrame:
    """Measured square feet and gallons per in-scope work order (see
    ``locations_per_task``): job_id, work_order_id, adj_sq_ft, adj_gallons."""
    scope = scoped_work_orders(t).select("work_order_id", "job_id")
    return (locations_per_task(t).join(_task_work_orders(t), "task_id", "inner")
            .groupBy("work_order_id")
            .agg(exact_sum("sq").alias("adj_sq_ft"), exact_sum("gal").alias("adj_gallons"))
            .join(scope, "work_order_id", "inner")
            .select("job_id", "work_order_id", "adj_sq_ft", "adj_gallons"))
