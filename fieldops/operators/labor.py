"""Crew hours from time punches.

Each punch is worth the minute boundaries it crosses divided by 60, rounded to
a tenth of an hour *before* summing.  Values are carried as integer tenths so
that sums are exact, and divided by ten only at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.functions.columns import (is_active_task, is_test_user, minutes_to_tenths,
                                        punch_minutes as _minutes)
from fieldops.operators.scope import scoped_work_orders
from fieldops.sources.tables import Tables


def punch_minutes(t: Tables) -> DataFrame:
    """Every time punch (deleted and repeated rows included) with its minutes and
    rounded hours: id, task_id, minutes, hours."""
    m = _minutes(F.col("in"), F.col("out"))
    return (t.timeclock.select("id", "task_id", m.alias("minutes"))
            .withColumn("hours", minutes_to_tenths("minutes") / 10.0))


def tenths_per_task(t: Tables, exclude_test_users: bool = False,
                    tasks: DataFrame | None = None) -> DataFrame:
    """Live punches summed per task in tenths of an hour: task_id, tenths.

    Pre-aggregating by task before any join keeps the shuffle at task grain,
    however many punches a single user or kiosk account records.  With ``tasks`` (a frame
    with task_id) only their punches are summed.
    """
    p = t.timeclock.where(F.col("deleted_at").isNull())
    if tasks is not None:
        p = p.join(tasks.select("task_id"), "task_id", "left_semi")
    if exclude_test_users:
        test_users = (t.users.where(is_test_user("first_name"))
                      .select(F.col("id").alias("user_id")))
        p = p.join(test_users, "user_id", "left_anti")
    return (p.select("task_id", minutes_to_tenths(_minutes(F.col("in"), F.col("out")))
                     .alias("tenths"))
            .groupBy("task_id").agg(F.sum("tenths").alias("tenths")))


def labor_tenths_per_work_order(t: Tables, exclude_test_users: bool = False) -> DataFrame:
    """Per work order with a live punch: tenths over all tasks and over active tasks.

    Columns: work_order_id, tenths_all, tenths_active, has_active.
    """
    tasks = t.tasks.select(F.col("id").alias("task_id"), "work_order_id", "task_status_id")
    act = is_active_task("task_status_id")
    return (tenths_per_task(t, exclude_test_users).join(tasks, "task_id", "inner")
            .groupBy("work_order_id")
            .agg(F.sum("tenths").alias("tenths_all"),
                 F.sum(F.when(act, F.col("tenths"))).alias("tenths_active"),
                 F.max(act).alias("has_active")))


def labor_hours(t: Tables, active_only: bool = False,
                exclude_test_users: bool = False) -> DataFrame:
    """Crew hours per in-scope work order: job_id, work_order_id, labor_hours.

    The work order's job must have a stage listed in ``project_stages``.  With
    ``active_only`` only punches on active (not cancelled) tasks count; with
    ``exclude_test_users`` punches by test accounts are dropped (unknown users stay).
    """
    per_wo = labor_tenths_per_work_order(t, exclude_test_users)
    if active_only:
        per_wo = per_wo.where(F.col("has_active")).withColumn("tenths", F.col("tenths_active"))
    else:
        per_wo = per_wo.withColumn("tenths", F.col("tenths_all"))
    scope = scoped_work_orders(t, require_known_stage=True).select("work_order_id", "job_id")
    return (per_wo.join(scope, "work_order_id", "inner")
            .select("job_id", "work_order_id",
                    (F.col("tenths") / 10.0).alias("labor_hours")))
