"""Accounting for recorded work: what is not billed yet, posted late, or left out of the reports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldops import config
from fieldops.functions.columns import (exact_sum, minutes_to_tenths, parse_number_or_zero,
                                        punch_minutes)
from fieldops.operators import costs
from fieldops.operators.completion import work_order_completion_year
from fieldops.operators.dates import last_work_date
from fieldops.operators.header import project_header
from fieldops.operators.scope import excluded_work_orders, jobs_with_stage, scoped_work_orders
from fieldops.operators.subcontractors import subcontractor_totals
from fieldops.sources.tables import Tables

# Why a work order is left out of the reports; the first that applies is the one reported.
EXCLUSIONS = ("deleted", "no_service", "no_job", "job_deleted", "job_stage", "job_status", "job_name")


def _tenths() -> Column:
    return minutes_to_tenths(punch_minutes(F.col("in"), F.col("out")))


def unbilled_work(t: Tables, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Finished in-scope work orders of reported jobs that nobody has billed by ``as_of``, with their
    cost and how long they have waited.

    Columns: work_order_id, job_id, manager_name, service_abbrev, status_name, last_date,
    days_waiting and cost (as in job margins).  Invoices dated later do not count, undated ones do;
    invoices that credit notes cancel leave a work order unbilled.
    """
    at = F.lit(as_of).cast("timestamp_ntz")
    billed = (t.invoices.where(F.col("deleted_at").isNull()
                               & F.coalesce(F.col("invoice_date") <= at, F.lit(True)))
              .groupBy("work_order_id").agg(exact_sum("amount").alias("billed"))
              .where("billed >= 0.01"))
    finished = work_order_completion_year(t, as_of).where("completion_year <> ''")
    statuses = t.work_order_statuses.select(F.col("id").alias("work_order_status_id"),
                                            F.col("name").alias("status_name"))
    open_work = (scoped_work_orders(t).join(finished, "work_order_id")
                 .join(billed, "work_order_id", "left_anti")
                 .join(last_work_date(t, as_of), "work_order_id")
                 .join(project_header(t).select("job_id", "manager_name"), "job_id")
                 .join(jobs_with_stage(t).select("job_id", "stage_known"), "job_id")
                 .join(statuses, "work_order_status_id", "left"))
    parts = {
        "labor_cost": costs.labor_cost(t), "material_cost": costs.material_cost(t),
        "equipment_cost": costs.equipment_cost(t),
        "subcontract_cost": subcontractor_totals(t).withColumnRenamed("sub_cost", "subcontract_cost")}
    for name, part in parts.items():
        open_work = open_work.join(part.select("work_order_id", name), "work_order_id", "left")
    labor = F.when(F.col("stage_known"), F.col("labor_cost"))
    rest = [F.coalesce(name, F.lit(0.0)) for name in parts if name != "labor_cost"]
    return open_work.select(
        "work_order_id", "job_id", "manager_name", F.col("abbreviation").alias("service_abbrev"),
        "status_name", "last_date", F.datediff(at, "last_date").cast("long").alias("days_waiting"),
        sum(rest, F.coalesce(labor, F.lit(0.0))).alias("cost"))


def period_adjustments(t: Tables) -> DataFrame:
    """Labor and material per month of work and month of posting, so that closed books can be
    corrected: work_month, posted_month, late, hours_added, hours_removed, material_added and
    material_removed.

    A row is added in the month it was recorded and, if it was deleted, removed in that month.
    Additions less removals are what the reports count for the month of work.
    """
    def posted(rows: DataFrame, value: Column, name: str, scope: DataFrame) -> DataFrame:
        months = [F.trunc(c, "MM").alias(c) for c in ("created_at", "deleted_at")]
        per_task = (rows.groupBy("task_id", *months, F.col("deleted_at").isNotNull().alias("gone"))
                    .agg(value.alias("value")))
        tasks = t.tasks.select(F.col("id").alias("task_id"), "work_order_id",
                               F.trunc("date", "MM").alias("work_month"))
        added = F.struct(F.col("created_at").alias("posted_month"), F.lit("added").alias("what"))
        removed = F.struct(F.col("deleted_at").alias("posted_month"), F.lit("removed").alias("what"))
        return (per_task.join(tasks, "task_id").join(scope.select("work_order_id"), "work_order_id", "left_semi")
                .select("work_month", "value", F.explode(F.when(F.col("gone"), F.array(added, removed))
                                                         .otherwise(F.array(added))).alias("p"))
                .groupBy("work_month", "p.posted_month")
                .agg(*[exact_sum(F.when(F.col("p.what") == what, F.col("value"))).alias(f"{name}_{what}")
                       for what in ("added", "removed")]))

    hours = posted(t.timeclock, F.sum(_tenths()) / 10.0, "hours",
                   scoped_work_orders(t, require_known_stage=True))
    material = posted(t.task_material, exact_sum(F.coalesce("actual", F.lit(0.0))), "material",
                      scoped_work_orders(t))
    sums = ["hours_added", "hours_removed", "material_added", "material_removed"]
    return (hours.unionByName(material, allowMissingColumns=True).groupBy("work_month", "posted_month")
            .agg(*[F.coalesce(F.max(c), F.lit(0.0)).alias(c) for c in sums])
            .select("work_month", "posted_month",
                    F.coalesce(F.col("posted_month") > F.col("work_month"), F.lit(False)).alias("late"), *sums))


def report_reconciliation(t: Tables) -> DataFrame:
    """Where all recorded labor, material, billing and subcontract cost went: source, reason,
    row_count and amount.

    Every row of the four source tables is counted under the first reason that keeps it out of the
    reports, or under 'reported': 'row_deleted', 'no_task', 'no_work_order', those of EXCLUSIONS,
    then 'no_stage' (labor of jobs whose stage is not catalogued).
    """
    gone = F.col("deleted_at").isNotNull().alias("gone")

    def added_up(source: str, rows: DataFrame, key: str, amount: Column) -> DataFrame:
        return rows.groupBy(key, gone).agg(F.count(F.lit(1)).alias("n"), amount.alias("amount")).withColumn(
            "source", F.lit(source))

    by_task = added_up("labor", t.timeclock, "task_id", F.sum(_tenths()) / 10.0).unionByName(
        added_up("material", t.task_material, "task_id", exact_sum("actual")))
    tasks = t.tasks.select(F.col("id").alias("task_id"), "work_order_id", F.lit(True).alias("has_task"))
    by_task = by_task.join(tasks, "task_id", "left").drop("task_id")
    by_order = added_up("invoices", t.invoices, "work_order_id", exact_sum("amount")).unionByName(
        added_up("subcontracts", t.work_order_subcontractors, "work_order_id",
                 exact_sum(parse_number_or_zero("bid")))).withColumn("has_task", F.lit(True))
    per_order = by_task.unionByName(by_order).groupBy("source", "work_order_id", "has_task", "gone").agg(
        F.sum("n").alias("n"), exact_sum("amount").alias("amount"))

    place = F.array_position(F.array(*map(F.lit, EXCLUSIONS)), F.col("reason"))
    excluded = excluded_work_orders(t).groupBy("work_order_id").agg(F.min_by("reason", place).alias("excluded"))
    orders = (t.work_orders.select(F.col("id").alias("work_order_id"), "job_id", F.lit(True).alias("has_order"))
              .join(excluded, "work_order_id", "left")
              .join(jobs_with_stage(t).select("job_id", "stage_known"), "job_id", "left").drop("job_id"))
    reason = (F.when(F.col("gone"), "row_deleted")
              .when(F.col("has_task").isNull(), "no_task")
              .when(F.col("has_order").isNull(), "no_work_order")
              .when(F.col("excluded").isNotNull(), F.col("excluded"))
              .when((F.col("source") == "labor") & ~F.col("stage_known"), "no_stage")
              .otherwise("reported"))
    return (per_order.join(orders, "work_order_id", "left").groupBy("source", reason.alias("reason"))
            .agg(F.sum("n").alias("row_count"), F.coalesce(exact_sum("amount"), F.lit(0.0)).alias("amount")))
