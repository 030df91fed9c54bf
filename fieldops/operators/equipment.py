"""Trucks (fleet ids) that carried material.

A material row qualifies when it is live, has an actual quantity, and sits on
an active task of a live work order.  Rows are first reduced to distinct
(task, truck) pairs, so a truck that appears on a large share of all rows
costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops import config
from fieldops.functions.columns import category_group, is_active_task
from fieldops.operators.scope import scoped_work_orders, services
from fieldops.sources.tables import Tables


def task_trucks(t: Tables) -> DataFrame:
    """Distinct (work_order_id, task_id, fleet_id) of qualifying rows on active tasks.

    A task whose qualifying rows all lack a truck keeps one row with a null fleet_id.
    """
    pairs = (t.task_material.where(F.col("deleted_at").isNull() & F.col("actual").isNotNull())
             .select("task_id", "fleet_id").distinct())
    tasks = (t.tasks.where(is_active_task("task_status_id"))
             .select(F.col("id").alias("task_id"), "work_order_id"))
    return pairs.join(tasks, "task_id", "inner")


def _group_rows(t: Tables, categories: Iterable[int] | None) -> DataFrame:
    scope = scoped_work_orders(t, categories).select("work_order_id", "job_id", "category")
    return task_trucks(t).join(scope, "work_order_id", "inner")


def equipment_deployments(t: Tables, categories: Iterable[int] = config.SURFACE) -> DataFrame:
    """Per job: distinct trucks per active task, summed over the job's tasks in the
    chosen categories (a truck on three tasks counts 3): job_id, deployments."""
    return (_group_rows(t, categories).groupBy("job_id")
            .agg(F.count("fleet_id").alias("deployments")))


def distinct_equipment(t: Tables) -> DataFrame:
    """Distinct trucks per live work order with a service (no job condition):
    work_order_id, equipment."""
    wo = (t.work_orders.where(F.col("deleted_at").isNull())
          .select(F.col("id").alias("work_order_id"), "service_id")
          .join(services(t).select("service_id"), "service_id", "left_semi")
          .select("work_order_id"))
    return (task_trucks(t).join(wo, "work_order_id", "left_semi")
            .groupBy("work_order_id")
            .agg(F.count_distinct("fleet_id").alias("equipment")))


def job_equipment(t: Tables) -> DataFrame:
    """Deployments and distinct trucks per job for surface and repair work:
    job_id, category_group, deployments, distinct_trucks."""
    rows = (_group_rows(t, config.SURFACE | config.REPAIR)
            .withColumn("category_group", category_group("category")))
    return (rows.groupBy("job_id", "category_group")
            .agg(F.count("fleet_id").alias("deployments"),
                 F.count_distinct("fleet_id").alias("distinct_trucks")))
