"""What planned work will need: material to order and crew hours."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops import config
from fieldops.functions.columns import is_active_task, region_label
from fieldops.operators import costs
from fieldops.operators.dates import next_work_date
from fieldops.operators.labor import tenths_per_task
from fieldops.operators.material import completed_material
from fieldops.operators.scope import jobs_with_stage, scoped_work_orders
from fieldops.operators.specs import estimated_material_newest
from fieldops.sources.tables import Tables


def material_demand(t: Tables, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Material that in-scope work planned after ``as_of`` still needs, so that it is ordered in time.

    Columns: month (of the work order's next task), location_id (of the job), material_id (of the
    service), quantity, work_orders and cost at the price that holds at ``as_of`` (null without one).
    A work order needs what its newest specification estimates for its service, less what was placed.
    """
    wo = scoped_work_orders(t).select("work_order_id", "job_id", "service_id", "material_id")
    planned = wo.join(next_work_date(t, as_of), "work_order_id").select(
        *wo.columns, F.trunc("next_date", "MM").alias("month"))
    placed = completed_material(t, until=as_of)
    needed = (planned.join(estimated_material_newest(t), ["work_order_id", "service_id"])
              .join(placed, "work_order_id", "left")
              .withColumn("open", F.col("est_material") - F.coalesce("act_material", F.lit(0.0)))
              .where("open > 0"))
    # A job's work orders are added up before they meet the job, so a very large job is no hot key.
    per_job = needed.groupBy("job_id", "month", "material_id").agg(
        F.sum("open").alias("open"), F.count(F.lit(1)).alias("n"))
    places = t.jobs.select(F.col("id").alias("job_id"), "location_id")
    total = (per_job.join(places, "job_id").groupBy("month", "location_id", "material_id")
             .agg(F.sum("open").alias("quantity"), F.sum("n").alias("work_orders"),
                  F.lit(as_of).cast("timestamp_ntz").alias("at")))
    prices = costs.rate_periods(t.material_prices, "material_id", "unit_cost")
    return costs.with_rate(total, prices, "material_id", "at").select(
        "month", "location_id", "material_id", "quantity", "work_orders",
        (F.col("quantity") * F.col("rate")).alias("cost"))


def crew_demand(t: Tables, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Crew hours that active tasks planned after ``as_of`` will need, judged by past tasks of the
    same service, so that crews can be planned.

    Columns: month, region, category, tasks, work_orders, expected_hours and unrated_tasks (of
    services without any past labor, which add no hours).  Past labor is that of in-scope work whose
    job has a catalogued stage, per task with a punch.
    """
    at = F.lit(as_of).cast("timestamp_ntz")
    tasks = t.tasks.where(is_active_task("task_status_id")).select(
        F.col("id").alias("task_id"), "work_order_id", "date")
    wo = scoped_work_orders(t).select("work_order_id", "job_id", "service_id", "category")
    past = tenths_per_task(t).join(tasks.where(F.col("date") < at), "task_id").groupBy("work_order_id").agg(
        F.sum("tenths").alias("tenths"), F.count(F.lit(1)).alias("n"))
    known = scoped_work_orders(t, require_known_stage=True).select("work_order_id", "service_id")
    pace = past.join(known, "work_order_id").groupBy("service_id").agg(
        (F.sum("tenths") / 10.0 / F.sum("n")).alias("hours_per_task"))
    planned = (tasks.where(F.col("date") > at)
               .groupBy("work_order_id", F.trunc("date", "MM").alias("month"))
               .agg(F.count(F.lit(1)).alias("tasks")))
    # One row per work order and month, so counting rows later counts work orders.
    per_job = (planned.join(wo, "work_order_id").groupBy("job_id", "service_id", "category", "month")
               .agg(F.sum("tasks").alias("tasks"), F.count(F.lit(1)).alias("n")))
    hours = F.col("tasks") * F.col("hours_per_task")
    return (per_job.join(jobs_with_stage(t), "job_id").join(pace, "service_id", "left")
            .groupBy("month", region_label("region_id").alias("region"), "category")
            .agg(F.sum("tasks").alias("tasks"), F.sum("n").alias("work_orders"),
                 F.coalesce(F.sum(hours), F.lit(0.0)).alias("expected_hours"),
                 F.sum(F.when(F.col("hours_per_task").isNull(), F.col("tasks")).otherwise(0))
                 .alias("unrated_tasks")))
