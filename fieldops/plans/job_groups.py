"""Per-job summaries by category group, each work order and task counted once.

Groups: 'surface' (category 1), 'repair' (2 and 3), 'support' (5) and, for
work-order counts only, 'subcontracted' (4).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops import config
from fieldops.functions.columns import category_group, in_set, percent_text
from fieldops.operators.counts import tasks_per_work_order
from fieldops.operators.dates import work_dates
from fieldops.operators.labor import labor_hours
from fieldops.operators.material import completed_material_variants
from fieldops.operators.scope import catalogued_work_orders, of_staged_jobs, scoped_work_orders, services
from fieldops.operators.specs import estimated_material
from fieldops.sources.tables import Tables

FIELD_GROUPS = ("surface", "repair", "support")


def _grouped(wo: DataFrame, groups=FIELD_GROUPS) -> DataFrame:
    return (wo.withColumn("category_group", category_group("category"))
            .where(F.col("category_group").isin(list(groups))))


def job_work_order_counts(t: Tables) -> DataFrame:
    """In-scope work orders per job and group: job_id, category_group, wo_count."""
    wo = _grouped(catalogued_work_orders(t), FIELD_GROUPS + ("subcontracted",))
    return of_staged_jobs(t, wo.groupBy("job_id", "category_group")
                          .agg(F.count(F.lit(1)).alias("wo_count")))


def job_category_labor(t: Tables) -> DataFrame:
    """Labor hours per job and group, each work order once:
    job_id, category_group, labor_hours."""
    svc = services(t).select("service_id", "category")
    wo = (t.work_orders.select(F.col("id").alias("work_order_id"), "service_id")
          .join(svc, "service_id", "inner"))
    tenths = labor_hours(t).withColumn("tenths", F.round(F.col("labor_hours") * 10).cast("long"))
    rows = _grouped(tenths.join(wo, "work_order_id", "inner"))
    return (rows.groupBy("job_id", "category_group")
            .agg((F.sum("tenths") / 10.0).alias("labor_hours")))


def job_task_counts(t: Tables) -> DataFrame:
    """Active tasks per job and group, each task once (work orders with a task):
    job_id, category_group, task_count."""
    rows = _grouped(scoped_work_orders(t)).join(tasks_per_work_order(t), "work_order_id")
    return (rows.groupBy("job_id", "category_group")
            .agg(F.sum("active_tasks").cast("long").alias("task_count")))


def job_work_dates(t: Tables, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Latest past and soonest future work date per job and group, as dates:
    job_id, category_group, last_date, next_date."""
    rows = _grouped(scoped_work_orders(t)).join(work_dates(t, as_of), "work_order_id", "left")
    return (rows.groupBy("job_id", "category_group")
            .agg(F.max("last_date").alias("last_date"), F.min("next_date").alias("next_date")))


def job_material_progress(t: Tables) -> DataFrame:
    """Estimated and placed material and percent complete per job, surface and
    repair, each work order once: job_id, category_group, est_material,
    act_material, pct_complete.  Repair counts only active tasks' placements."""
    wo = _grouped(scoped_work_orders(t), ("surface", "repair"))
    est = estimated_material(t, wo)
    act = completed_material_variants(t).select(
        "work_order_id",
        F.when(F.col("n_live_all") > 0, F.col("act_live_all")).alias("act_all"),
        F.when(F.col("n_live_active") > 0, F.col("act_live_active")).alias("act_active"))
    rows = (wo.join(est, ["work_order_id", "service_id"], "left")
            .join(act, "work_order_id", "left")
            .withColumn("act", F.when(F.col("category_group") == "repair", F.col("act_active"))
                        .otherwise(F.col("act_all"))))
    return (rows.groupBy("job_id", "category_group")
            .agg(F.sum("est_material").alias("est_material"),
                 F.sum("act").alias("act_material"))
            .withColumn("pct_complete", percent_text("act_material", "est_material")))


def support_dates_as_written(t: Tables,
                             as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Printed support dates per job: the greatest MM-dd-yyyy text of last and next
    dates over live support work orders of live jobs (stage not checked):
    job_id, last_text, next_text."""
    wo = scoped_work_orders(t, config.SUPPORT, stage_check=False)
    rows = wo.select("work_order_id", "job_id").join(work_dates(t, as_of), "work_order_id",
                                                     "left")
    return (rows.groupBy("job_id")
            .agg(F.coalesce(F.max("last_date_text"), F.lit(config.NO_LAST_DATE))
                 .alias("last_text"),
                 F.coalesce(F.max("next_date_text"), F.lit(config.NO_NEXT_DATE))
                 .alias("next_text")))


def percent_complete(t: Tables) -> DataFrame:
    """Percent of estimated material placed per live work order with a service:
    work_order_id, est_material, act_material, pct_complete."""
    wo = (t.work_orders.where(F.col("deleted_at").isNull())
          .select(F.col("id").alias("work_order_id"), "service_id")
          .join(services(t).select("service_id"), "service_id", "left_semi"))
    act = completed_material_variants(t).select(
        "work_order_id", F.when(F.col("n_live_all") > 0, F.col("act_live_all"))
        .alias("act_material"))
    return (wo.join(estimated_material(t, wo), ["work_order_id", "service_id"], "left")
            .join(act, "work_order_id", "left")
            .select("work_order_id", "est_material", "act_material",
                    percent_text("act_material", "est_material").alias("pct_complete")))


def work_order_tcd(t: Tables) -> DataFrame:
    """One completion label per in-scope work order: the newest live subcontractor
    row's for subcontracted work, else the newest live spec's; 'TBD - TBD' when
    there is none: work_order_id, tcd."""
    from fieldops.operators.specs import latest_spec, tcd_text
    from fieldops.operators.subcontractors import subcontractor_tcd
    tbd = f"{config.TBD} - {config.TBD}"
    spec = latest_spec(t).select("work_order_id", tcd_text("fields").alias("spec_tcd"))
    sub = subcontractor_tcd(t).withColumnRenamed("tcd", "sub_tcd")
    wo = scoped_work_orders(t).select("work_order_id", "category")
    return (wo.join(spec, "work_order_id", "left").join(sub, "work_order_id", "left")
            .select("work_order_id",
                    F.when(F.col("category") == 4, F.coalesce("sub_tcd", F.lit(tbd)))
                    .otherwise(F.coalesce("spec_tcd", F.lit(tbd))).alias("tcd")))


def work_order_report_row_counts(t: Tables, estimator_id) -> DataFrame:
    """Rows the printed detail report shows per work order of one estimator's
    eligible jobs: max(1, live specs) x max(1, subcontractor rows incl. deleted):
    work_order_id, job_id, rows."""
    from fieldops.operators.scope import eligible_jobs
    from fieldops.operators.subcontractors import subcontractor_row_counts
    jobs = eligible_jobs(t)
    if isinstance(estimator_id, DataFrame):
        jobs = jobs.join(F.broadcast(estimator_id), "estimator_id", "left_semi")
    else:
        jobs = jobs.where(F.col("estimator_id") == estimator_id)
    wo = (scoped_work_orders(t).select("work_order_id", "job_id")
          .join(jobs.select("job_id"), "job_id", "left_semi"))
    live_specs = (t.work_order_services_json.where(F.col("deleted_at").isNull())
                  .groupBy("work_order_id").agg(F.count(F.lit(1)).alias("n_spec")))
    return (wo.join(live_specs, "work_order_id", "left")
            .join(subcontractor_row_counts(t), "work_order_id", "left")
            .select("work_order_id", "job_id",
                    (F.greatest(F.coalesce("n_spec", F.lit(0)), F.lit(1))
                     * F.greatest(F.coalesce("n_sub", F.lit(0)), F.lit(1)))
                    .cast("long").alias("rows")))


def surface_as_written(t: Tables, as_of: _dt.datetime = config.DEFAULT_AS_OF,
                       with_material: bool = True) -> DataFrame:
    """Surface measures per job as the one-line reports print them, where a work
    order repeats once per spec row (deleted included, at least once):
    job_id, labor_hours, task_count, rep_area, act_qty, est_sum, act_sum,
    pct_complete, id_1, id_2, id_3.  Without ``with_material`` material rows are not read,
    and act_qty, act_sum and pct_complete mean nothing."""
    from fieldops.plans.rollups import surface_rollup
    from fieldops.plans.base import work_order_measures
    m = work_order_measures(t, as_of, with_material=with_material)
    r = surface_rollup(t, config.ReportConfig(as_of=as_of), measures=m, with_sums=True)
    return r.select("job_id", "labor_hours", "task_count", "rep_area", "act_qty",
                    "est_sum", "act_sum", "pct_complete", "id_1", "id_2", "id_3")
