"""Counts of in-scope work orders and of active tasks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops import config
from fieldops.functions.columns import is_active_task
from fieldops.operators.scope import catalogued_work_orders, of_staged_jobs, scoped_work_orders
from fieldops.sources.tables import Tables


def tasks_per_work_order(t: Tables) -> DataFrame:
    """Per work order with a task: tasks (any status) and active tasks.

    Columns: work_order_id, n_tasks, active_tasks.  Task ids are unique.
    """
    return (t.tasks.groupBy("work_order_id")
            .agg(F.count(F.lit(1)).alias("n_tasks"),
                 F.count(F.when(is_active_task("task_status_id"), F.col("id")))
                 .alias("active_tasks")))


def work_order_count(t: Tables, categories: Iterable[int] = config.SURFACE,
                     rule: str = "all") -> DataFrame:
    """In-scope work orders per job within ``categories``: job_id, wo_count.

    ``rule``: 'all' counts every one; 'with_active_task' only those with an
    active task; 'largest_per_service' counts per service and keeps the largest.
    """
    wo = catalogued_work_orders(t, categories).select("work_order_id", "job_id", "service_id")
    if rule == "all":
        return of_staged_jobs(t, wo.groupBy("job_id").agg(F.count(F.lit(1)).alias("wo_count")))
    if rule == "with_active_task":
        active = t.tasks.where(is_active_task("task_status_id")).select("work_order_id")
        return of_staged_jobs(t, wo.join(active, "work_order_id", "left_semi")
                              .groupBy("job_id").agg(F.count(F.lit(1)).alias("wo_count")))
    if rule == "largest_per_service":
        return of_staged_jobs(t, wo.groupBy("job_id", "service_id").agg(F.count(F.lit(1)).alias("n"))
                              .groupBy("job_id").agg(F.max("n").alias("wo_count")))
    raise ValueError(f"unknown rule {rule!r}")


def task_count(t: Tables, grain: str = "job_service",
               categories: Iterable[int] = config.SURFACE) -> DataFrame:
    """Active tasks per (job, service) or per work order:
    job_id, service_id, work_order_id, task_count.

    At 'job_service' grain only services in ``categories`` count, and a pair is
    listed when its work orders have a task of any status (work_order_id is null).
    At 'work_order' grain every category counts and each work order with a task is
    listed.
    """
    per_wo = tasks_per_work_order(t)
    if grain == "job_service":
        wo = scoped_work_orders(t, categories).select("work_order_id", "job_id", "service_id")
        return (per_wo.join(wo, "work_order_id", "inner")
                .groupBy("job_id", "service_id")
                .agg(F.sum("active_tasks").alias("task_count"))
                .select("job_id", "service_id", F.lit(None).cast("long").alias("work_order_id"),
                        "task_count"))
    if grain == "work_order":
        wo = scoped_work_orders(t).select("work_order_id", "job_id", "service_id")
        return (per_wo.join(wo, "work_order_id", "inner")
                .select("job_id", "service_id", "work_order_id",
                        F.col("active_tasks").alias("task_count")))
    raise ValueError(f"unknown grain {grain!r}")
