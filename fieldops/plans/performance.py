"""Business performance: margins per job and production per month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.functions.columns import category_group, region_label
from fieldops.operators import costs
from fieldops.operators.labor import tenths_per_task
from fieldops.operators.material import locations_per_task, material_per_task
from fieldops.operators.scope import catalogued_work_orders, jobs_with_stage
from fieldops.operators.subcontractors import subcontractor_totals
from fieldops.sources.tables import Tables

COSTS = ("labor_cost", "material_cost", "equipment_cost", "subcontract_cost")


def _stacked(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def job_margin(t: Tables) -> DataFrame:
    """Revenue, cost and gross margin per job and category group of its in-scope work
    orders, and per job in all (group 'total', which includes work outside the groups).

    Columns: job_id, category_group, revenue, invoice_year (of the latest invoice),
    labor_cost, material_cost, equipment_cost, subcontract_cost, total_cost, gm, gm_pct
    (null without revenue) and unpriced (items counted as 0 because no rate holds).
    Labor counts only for jobs whose stage is catalogued.
    """
    # Work orders themselves take part, so that those without any money are listed.
    wo = catalogued_work_orders(t).select("work_order_id", "job_id", "category")
    subcontracts = subcontractor_totals(t).select("work_order_id",
                                                  F.col("sub_cost").alias("subcontract_cost"))
    money = _stacked([costs.invoiced(t), costs.labor_cost(t), costs.material_cost(t),
                      costs.equipment_cost(t), subcontracts])
    sums = ["revenue", *COSTS, "labor_unpriced", "unpriced"]

    def totals(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums],
                                       F.max("last_invoice").alias("last_invoice"))

    per_category = totals(wo.join(totals(money, "work_order_id"), "work_order_id", "left"),
                          "job_id", "category")
    groups = F.array_compact(F.array(category_group("category"), F.lit("total")))
    per_group = totals(per_category.withColumn("category_group", F.explode(groups)),
                       "job_id", "category_group")
    labor_counts = F.col("stage_known")
    known = per_group.join(jobs_with_stage(t), "job_id").select(
        "job_id", "category_group", F.year("last_invoice").cast("long").alias("invoice_year"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        F.coalesce(F.when(labor_counts, F.col("labor_cost")), F.lit(0.0)).alias("labor_cost"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in COSTS[1:]],
        (F.coalesce("unpriced", F.lit(0))
         + F.coalesce(F.when(labor_counts, F.col("labor_unpriced")), F.lit(0))).alias("unpriced"))
    return (known.withColumn("total_cost", sum((F.col(c) for c in COSTS[1:]), F.col(COSTS[0])))
            .withColumn("gm", F.col("revenue") - F.col("total_cost"))
            .withColumn("gm_pct", F.when(F.col("revenue") >= 0.01,
                                         100 * F.col("gm") / F.col("revenue")))
            .select("job_id", "category_group", "revenue", "invoice_year", *COSTS,
                    "total_cost", "gm", "gm_pct", "unpriced"))


def monthly_production(t: Tables) -> DataFrame:
    """Crew hours, material and measured area of in-scope work per month of the task's
    date (null: undated), region and service category.

    Columns: month, region, category, labor_hours, material, sq_ft, gallons, work_orders
    (with anything recorded that month) and sq_ft_per_hour (null without labor).  Labor
    counts only for jobs whose stage is catalogued.
    """
    recorded = _stacked([
        tenths_per_task(t),
        material_per_task(t).select("task_id", F.col("total").alias("material")),
        locations_per_task(t).select("task_id", F.col("sq").alias("sq_ft"),
                                     F.col("gal").alias("gallons"))])
    sums = ["tenths", "material", "sq_ft", "gallons"]
    tasks = t.tasks.select(F.col("id").alias("task_id"), "work_order_id",
                           F.trunc("date", "MM").alias("month"))
    # One row per work order and month, so counting rows later counts work orders.
    monthly = (recorded.join(tasks, "task_id").groupBy("work_order_id", "month")
               .agg(*[F.sum(c).alias(c) for c in sums]))
    rows = (monthly.join(catalogued_work_orders(t).select("work_order_id", "job_id", "category"),
                         "work_order_id")
            .join(jobs_with_stage(t), "job_id")
            .withColumn("tenths", F.when(F.col("stage_known"), F.col("tenths")))
            .where(F.coalesce("tenths", "material", "sq_ft").isNotNull()))
    hours = F.coalesce(F.sum("tenths"), F.lit(0)) / 10.0
    return (rows.groupBy("month", region_label("region_id").alias("region"), "category")
            .agg(hours.alias("labor_hours"),
                 *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in sums[1:]],
                 F.count(F.lit(1)).alias("work_orders"))
            .withColumn("sq_ft_per_hour", F.when(F.col("labor_hours") >= 0.05,
                                                 F.col("sq_ft") / F.col("labor_hours"))))
