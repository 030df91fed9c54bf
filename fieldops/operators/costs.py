"""What work orders cost and bring in, priced from dated rates.

A rate holds from its ``valid_from`` (inclusive) until the next one of the same user or
material.  An item that is worth something but has no rate costs 0 and is counted as
unpriced, so that a margin built on missing rates can be recognised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldops.functions.columns import minutes_to_tenths, punch_minutes
from fieldops.operators.equipment import task_trucks
from fieldops.session import materialize
from fieldops.sources.tables import Tables


def rate_periods(rates: DataFrame, key: str, rate: str) -> DataFrame:
    """Each rate with the time it holds: key, rate, valid_from, valid_to (null: still holds).

    Rows without a date or rate are ignored; of rows with the same date the greatest id wins.
    The periods of one key never overlap.
    """
    return (rates.where(F.col("valid_from").isNotNull() & F.col(rate).isNotNull())
            .groupBy(key, "valid_from").agg(F.max_by(rate, "id").alias("rate"))
            .withColumn("valid_to", F.lead("valid_from").over(
                Window.partitionBy(key).orderBy("valid_from"))))


def with_rate(items: DataFrame, periods: DataFrame, key: str, at: str) -> DataFrame:
    """``items`` with the ``rate`` that holds for ``key`` at time ``at`` (null if none does)."""
    i, p = items.alias("i"), periods.alias("p")
    holds = ((F.col(f"i.{key}") == F.col(f"p.{key}"))
             & (F.col(f"i.{at}") >= F.col("p.valid_from"))
             & (F.col("p.valid_to").isNull() | (F.col(f"i.{at}") < F.col("p.valid_to"))))
    return i.join(p, holds, "left").select("i.*", "p.rate")


def labor_cost(t: Tables) -> DataFrame:
    """Live punches priced at their user's hourly rate when they began, per work order:
    work_order_id, labor_cost, labor_unpriced."""
    tenths = minutes_to_tenths(punch_minutes(F.col("in"), F.col("out")))
    punches = (t.timeclock.where(F.col("deleted_at").isNull())
               .select("task_id", "user_id", F.col("in").alias("began"), tenths.alias("tenths"))
               .where(F.col("tenths") != 0))
    # Written first: Spark then knows the size of the rates, and can split the punches of an account
    # that a whole crew shares.
    periods = materialize(rate_periods(t.labor_rates, "user_id", "hourly_rate"), "rate_periods")
    priced = with_rate(punches, periods, "user_id", "began")
    per_task = priced.groupBy("task_id").agg(
        F.sum(F.col("tenths") / 10.0 * F.col("rate")).alias("cost"),
        F.count(F.when(F.col("rate").isNull(), 1)).alias("unpriced"))
    tasks = t.tasks.select(F.col("id").alias("task_id"), "work_order_id")
    return (per_task.join(tasks, "task_id").groupBy("work_order_id")
            .agg(F.sum("cost").alias("labor_cost"), F.sum("unpriced").alias("labor_unpriced")))


def material_cost(t: Tables) -> DataFrame:
    """Live material rows priced at the material's unit cost on the task's date, per work
    order: work_order_id, material_cost, unpriced."""
    used = (t.task_material.where(F.col("deleted_at").isNull() & (F.col("actual") != 0))
            .groupBy("task_id", "material_id")
            .agg(F.sum("actual").alias("quantity"), F.count(F.lit(1)).alias("n")))
    dated = used.join(t.tasks.select(F.col("id").alias("task_id"), "work_order_id", "date"),
                      "task_id")
    priced = with_rate(dated, rate_periods(t.material_prices, "material_id", "unit_cost"),
                       "material_id", "date")
    return priced.groupBy("work_order_id").agg(
        F.sum(F.col("quantity") * F.col("rate")).alias("material_cost"),
        F.sum(F.when(F.col("rate").isNull(), F.col("n"))).alias("unpriced"))


def equipment_cost(t: Tables) -> DataFrame:
    """Day rates of the trucks deployed, each once per active task, per work order:
    work_order_id, equipment_cost, unpriced."""
    rates = t.trucks.select(F.col("id").alias("fleet_id"), "day_rate")
    return (task_trucks(t).where(F.col("fleet_id").isNotNull())
            .join(rates, "fleet_id", "left").groupBy("work_order_id")
            .agg(F.sum("day_rate").alias("equipment_cost"),
                 F.count(F.when(F.col("day_rate").isNull(), 1)).alias("unpriced")))


def invoiced(t: Tables) -> DataFrame:
    """Live invoices per work order: work_order_id, revenue, last_invoice."""
    return (t.invoices.where(F.col("deleted_at").isNull()).groupBy("work_order_id")
            .agg(F.sum("amount").alias("revenue"), F.max("invoice_date").alias("last_invoice")))
