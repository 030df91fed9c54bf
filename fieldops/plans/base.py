"""The per-work-order base that every report rolls up.

``work_order_measures`` computes, for each in-scope work order, every measure
in every variant the reports need, reading each child table once: punches are
summed per task, material rows per task, spec documents are parsed once per
row.  Each aggregate is keyed by work order, so the final joins line up on
one partitioning.

The printed one-line reports join a work order once per specification row
(the *fan-out*).  Rather than materialising those copies, roll-ups multiply a
work order's values by its number of copies, which gives the same sums.
``work_order_base`` materialises the copies for inspection.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldops import config
from fieldops.config import ReportConfig
from fieldops.functions.columns import (category_group, date_text, exact_sum, in_set,
                                        is_active_task, round_half_away)
from fieldops.operators.labor import tenths_per_task
from fieldops.operators.scope import scoped_work_orders, services
from fieldops.operators.specs import spec_row_measures
from fieldops.operators.subcontractors import subcontractor_stats
from fieldops.session import materialize
from fieldops.sources.tables import Tables


def _newest(value: Column, cond: Column) -> Column:
    key = F.struct(F.col("updated_at").isNotNull(), F.col("updated_at"), F.col("spec_id"))
    return F.max_by(value, F.when(cond, key))


def spec_stats(t: Tables, work_orders: DataFrame | None = None,
               rows: DataFrame | None = None) -> DataFrame:
    """Per work order, from its spec rows (one JSON parse per row).

    n_specs_all, n_specs_live; sq_all / sq_live (summed specified area);
    est_all, crack_all, ccj_all, has_area_all (live rows of the work order's own
    service with areas); newest live row: spec_newest (its id), sq_newest, tcd_newest_live, est_newest,
    crack_newest, ccj_newest, has_area_newest; tcd_newest_any (deleted included);
    crack_repair_specs (crack feet of live specs whose own service is a repair service,
    whatever the work order's service).  ``rows`` are the measures per spec row, if the
    caller has them already.
    """
    rows = spec_row_measures(t, work_orders) if rows is None else rows
    if work_orders is None:
        wo = t.work_orders.select(F.col("id").alias("work_order_id"),
                                  F.col("service_id").alias("wo_service_id"))
    else:
        wo = work_orders.select("work_order_id", F.col("service_id").alias("wo_service_id"))
    spec_cat = services(t).select("service_id", F.col("category").alias("spec_category"))
    rows = rows.join(wo, "work_order_id", "inner").join(spec_cat, "service_id", "left")
    live = ~F.col("deleted")
    repair_spec = live & in_set("spec_category", config.REPAIR) & (F.col("n_areas") > 0)
    own = F.col("service_id") == F.col("wo_service_id")
    has_area = F.col("n_areas") > 0
    own_area = live & own & has_area
    est_val = F.when(F.col("est_n") > 0, F.col("est_sum"))
    newest = _newest(F.struct(
        F.col("spec_id"), F.col("sq_ft"), F.col("tcd"),
        F.when(own & has_area, est_val).alias("est"),
        F.when(own & has_area, F.col("crack")).alias("crack"),
        F.when(own & has_area, F.col("ccj")).alias("ccj"),
        (own & has_area).alias("has_area")), live)
    return (rows.groupBy("work_order_id")
            .agg(F.count(F.lit(1)).alias("n_specs_all"),
                 F.count(F.when(live, 1)).alias("n_specs_live"),
                 F.sum("sq_ft").alias("sq_all"),
                 F.sum(F.when(live, F.col("sq_ft"))).alias("sq_live"),
                 round_half_away(F.sum(F.when(own_area, est_val)), 0).alias("est_all"),
                 F.sum(F.when(own_area, F.col("crack"))).alias("crack_all"),
                 F.sum(F.when(own_area, F.col("ccj"))).alias("ccj_all"),
                 F.coalesce(F.max(own_area), F.lit(False)).alias("has_area_all"),
                 F.sum(F.when(repair_spec, F.col("crack"))).alias("crack_repair_specs"),
                 newest.alias("nw"),
                 _newest(F.col("tcd"), F.lit(True)).alias("tcd_newest_any"))
            .select("work_order_id", "n_specs_all", "n_specs_live", "sq_all", "sq_live",
                    "est_all", "crack_all", "ccj_all", "has_area_all", "crack_repair_specs",
                    F.col("nw.spec_id").alias("spec_newest"),
                    F.col("nw.sq_ft").alias("sq_newest"),
                    F.col("nw.tcd").alias("tcd_newest_live"),
                    round_half_away(F.col("nw.est"), 0).alias("est_newest"),
                    F.col("nw.crack").alias("crack_newest"),
                    F.col("nw.ccj").alias("ccj_newest"),
                    F.coalesce(F.col("nw.has_area"), F.lit(False)).alias("has_area_newest"),
                    "tcd_newest_any"))


def task_facts(t: Tables, work_orders: DataFrame, exclude_test_users: bool = False,
               few: bool = False, with_material: bool = True) -> DataFrame:
    """One row per task of ``work_orders`` with everything measured below the task.

    Tasks are left-joined to their raw material rows once (one scan of each, one
    shuffle by task_id) and aggregated per task in that same partitioning: totals
    of live rows, the placed quantity of the service's own material on completed
    tasks (live and deleted rows), and the set of trucks on live rows with a
    quantity.  Punches are summed per task, in integer tenths of an hour, before
    they are joined.

    ``work_orders`` needs work_order_id and material_id (the service's material).  With ``few``
    (they are a small part of all), other work orders' punches are dropped before they are summed.
    Without ``with_material`` material rows are not read and their measures are null.
    """
    tasks = (t.tasks.select(F.col("id").alias("task_id"), "work_order_id", "task_status_id",
                            "material_complete", "date")
             .join(work_orders.select("work_order_id",
                                      F.col("material_id").alias("service_material_id")),
                   "work_order_id", "inner"))
    if not with_material:
        nothing = F.lit(None)
        per_task = tasks.select(
            "task_id", "work_order_id", "task_status_id", "date",
            *[nothing.cast("double").alias(c) for c in ("total", "total_set", "own_live", "own_deleted")],
            *[nothing.cast("long").alias(c) for c in ("own_live_n", "own_deleted_n")],
            nothing.cast("array<bigint>").alias("trucks"), F.lit(False).alias("has_truck_row"))
        return _with_labor(t, per_task, exclude_test_users, tasks if few else None)
    rows = tasks.join(t.task_material.select("task_id", "material_id", "fleet_id", "actual",
                                             "deleted_at", F.lit(True).alias("_row")),
                      "task_id", "left")
    live = F.col("_row").isNotNull() & F.col("deleted_at").isNull()
    gone = F.col("_row").isNotNull() & F.col("deleted_at").isNotNull()
    own = (F.col("material_id") == F.col("service_material_id")) & \
        F.col("material_complete").isNotNull()
    qualifies = live & F.col("actual").isNotNull()
    per_task = (rows.groupBy("task_id", "work_order_id", "task_status_id", "date")
                .agg(exact_sum(F.when(live, F.coalesce(F.col("actual"), F.lit(0.0)))).alias("total"),
                     F.sum(F.when(live, F.col("actual"))).alias("total_set"),
                     F.sum(F.when(live & own, F.col("actual"))).alias("own_live"),
                     F.count(F.when(live & own, 1)).alias("own_live_n"),
                     F.sum(F.when(gone & own, F.col("actual"))).alias("own_deleted"),
                     F.count(F.when(gone & own, 1)).alias("own_deleted_n"),
                     F.collect_set(F.when(qualifies, F.col("fleet_id"))).alias("trucks"),
                     F.coalesce(F.max(qualifies), F.lit(False)).alias("has_truck_row")))
    return _with_labor(t, per_task, exclude_test_users, tasks if few else None)


def _with_labor(t: Tables, per_task: DataFrame, exclude_test_users: bool,
                tasks: DataFrame | None) -> DataFrame:
    return (per_task.join(tenths_per_task(t, exclude_test_users, tasks), "task_id", "left")
            .withColumn("active", is_active_task("task_status_id")))


def work_order_task_measures(facts: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Task facts rolled up to work orders in one aggregation.

    tenths_all/tenths_active (labor), total_all/total_active/total_active_set
    (material of any kind), act_live_all/act_live_active/act_deleted_active
    (placed own material, rounded; null without a counted row), n_tasks,
    active_tasks, last_date/next_date around ``as_of``, deployments (distinct
    trucks per active task, summed) and equipment (distinct trucks per work order).

    Each task row is expanded to one row per truck (at least one row), so the
    distinct truck count shares the aggregation with the per-task sums, which
    read only the first row of each task.
    """
    at = F.lit(as_of).cast("timestamp_ntz")
    rows = facts.select("*", F.posexplode_outer("trucks").alias("truck_pos", "fleet_id"))
    first = F.col("truck_pos").isNull() | (F.col("truck_pos") == 0)
    a = first & F.col("active")
    d = F.when(first, F.col("date"))
    truck_task = F.col("active") & F.col("has_truck_row")

    def total(value, cond=first):
        return F.sum(F.when(cond, F.col(value)))

    def placed(value, n, cond):
        return F.when(total(n, cond) > 0, round_half_away(total(value, cond), 0))

    return (rows.groupBy("work_order_id").agg(
        total("tenths").alias("tenths_all"),
        total("tenths", a).alias("tenths_active"),
        exact_sum(F.when(first, F.col("total"))).alias("total_all"),
        total("total", a).alias("total_active"),
        total("total_set", a).alias("total_active_set"),
        placed("own_live", "own_live_n", first).alias("act_live_all"),
        placed("own_live", "own_live_n", a).alias("act_live_active"),
        placed("own_deleted", "own_deleted_n", a).alias("act_deleted_active"),
        F.count(F.when(first, 1)).alias("n_tasks"),
        F.count(F.when(a, 1)).alias("active_tasks"),
        F.max(F.when(d < at, d)).alias("last_date"),
        F.min(F.when(d > at, d)).alias("next_date"),
        F.sum(F.when(first & truck_task, F.size("trucks"))).alias("deployments"),
        F.when(F.max(truck_task), F.count_distinct(F.when(truck_task, F.col("fleet_id"))))
        .alias("equipment"))
        .withColumn("last_date_text", date_text("last_date"))
        .withColumn("next_date_text", date_text("next_date")))


def work_order_measures(t: Tables, as_of: _dt.datetime = config.DEFAULT_AS_OF,
                        with_subcontractors: bool = False,
                        any_service: bool = False,
                        jobs: DataFrame | None = None,
                        exclude_test_users: bool = False,
                        with_material: bool = True, any_stage: bool = False,
                        spec_rows: DataFrame | None = None) -> DataFrame:
    """Every in-scope work order with all its measures (nulls where none apply).

    With ``any_service`` live work orders of in-scope jobs whose service is not in
    the catalogue are kept too, with a null category, so that job-level sums over
    any live work order (the repair crack feet) can be read from the same table.
    With ``any_stage`` work orders of live jobs in any stage are kept.  ``with_material``
    and ``spec_rows`` are passed on to ``task_facts`` and ``spec_stats``.
    """
    wo = scoped_work_orders(t, check_service=not any_service, stage_check=not any_stage)
    if jobs is not None:
        # Restrict to the report's jobs first, so that tasks, punches, material rows and
        # documents of other jobs are dropped before they are aggregated or parsed.
        wo = wo.join(jobs.select("job_id"), "job_id", "left_semi")
    stages = t.project_stages.select(F.col("id").alias("project_stage_id"))
    known_stage_jobs = (t.jobs.select(F.col("id").alias("job_id"), "project_stage_id")
                        .join(stages, "project_stage_id", "left_semi")
                        .select("job_id", F.lit(True).alias("stage_known")))
    statuses = t.work_order_statuses.select(
        F.col("id").alias("work_order_status_id"), F.col("name").alias("status_name"))
    measured = work_order_task_measures(task_facts(
        t, wo, exclude_test_users, few=jobs is not None, with_material=with_material), as_of)
    out = (wo.join(known_stage_jobs, "job_id", "left")
           .join(statuses, "work_order_status_id", "left")
           .join(measured, "work_order_id", "left")
           .join(spec_stats(t, wo, spec_rows), "work_order_id", "left"))
    known = F.coalesce(F.col("stage_known"), F.lit(False))
    # Labor is carried in exact integer tenths of an hour (tenths_all, tenths_active) so
    # that roll-up sums do not depend on row order; labor_all/labor_active are hours.
    out = (out.withColumn("tenths_all", F.when(known, F.col("tenths_all")))
           .withColumn("tenths_active", F.when(known, F.col("tenths_active")))
           .withColumn("labor_all", F.col("tenths_all") / 10.0)
           .withColumn("labor_active", F.col("tenths_active") / 10.0)
           .withColumn("n_specs_all", F.coalesce("n_specs_all", F.lit(0)))
           .withColumn("n_specs_live", F.coalesce("n_specs_live", F.lit(0))))
    if with_subcontractors:
        chosen = None if jobs is None else wo
        out = (out.join(subcontractor_stats(t, chosen), "work_order_id", "left")
               .withColumn("n_sub", F.coalesce("n_sub", F.lit(0))))
    return out


def chosen_work_orders(t: Tables, cfg: ReportConfig) -> Tables:
    """The tables with only the work orders whose service and category the report asks for."""
    if cfg.services is None and cfg.categories is None:
        return t
    svc = services(t)
    if cfg.services is not None:
        svc = svc.where(in_set("service_id", cfg.services))
    if cfg.categories is not None:
        svc = svc.where(in_set("category", cfg.categories))
    kept = t.work_orders.join(svc.select("service_id"), "service_id", "left_semi")
    return Tables(t.spark, lambda name: kept if name == "work_orders" else t[name])


def shared_measures(t: Tables, as_of: _dt.datetime = config.DEFAULT_AS_OF,
                    exclude_test_users: bool = False) -> DataFrame:
    """``work_order_measures`` (with ``any_service``) computed once and written to the
    session's shared checkpoint folder, so the several roll-ups of a report read a
    written table instead of recomputing every measure from the source tables."""
    return materialize(work_order_measures(t, as_of, any_service=True, exclude_test_users=exclude_test_users),
                       "work_order_measures")


def work_order_base(t: Tables, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """The rows that the one-line reports roll up, with every measure of the work order.

    ``variant`` says which report reads a row.  'every_spec': surface work orders of the
    printed reports, and repair ones of the combined report, appear once per spec row,
    deleted rows included, and once if they have none.  'newest_spec': each work order once
    with its newest live spec, as the repair report, the corrected reports and all support
    columns read it.  spec_id, spec_area and spec_tcd are that spec's own id, area and
    completion label; rank is the work order's place in its job and category group (1 leads).
    """
    from fieldops.operators.ranking import positions_within, priority_order

    # Written once, so that documents are parsed a single time for both variants.
    spec_rows = materialize(spec_row_measures(t), "spec_rows")
    m = (work_order_measures(t, as_of, spec_rows=spec_rows)
         .withColumn("category_group", category_group("category"))
         .where(in_set("category_group", ("surface", "repair", "support")))
         .withColumn("job_group", F.struct("job_id", "category_group")))
    ranked = positions_within(m, "job_group", priority_order()).drop("job_group")
    own = spec_rows.select("work_order_id", "spec_id", F.col("sq_ft").alias("spec_area"),
                           F.col("tcd").alias("spec_tcd"))
    every = (ranked.where(F.col("category_group") != "support")
             .join(own, "work_order_id", "left").withColumn("variant", F.lit("every_spec")))
    newest = ranked.select("*", F.col("spec_newest").alias("spec_id"),
                           F.col("sq_newest").alias("spec_area"),
                           F.col("tcd_newest_live").alias("spec_tcd"),
                           F.lit("newest_spec").alias("variant"))
    return every.unionByName(newest)
