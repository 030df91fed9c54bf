"""The reports: per-work-order detail, three one-line reports, the margin
worksheet, the service list, the bundle of four and CSV export.

Every report is one Spark plan over the source tables; columns carry
snake_case names in display order (see ``layouts``).  Rows are ordered as
printed where the printed report is ordered.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops import config
from fieldops.config import ReportConfig
from fieldops.functions.columns import in_set, percent_text
from fieldops.operators.completion import category_completion_year, completion_aggs
from fieldops.operators.header import project_header
from fieldops.operators.scope import eligible_jobs, jobs_with_field_work, scoped_work_orders
from fieldops.plans import layouts
from fieldops.operators.specs import spec_row_measures
from fieldops.plans.base import chosen_work_orders, shared_measures, work_order_measures
from fieldops.plans.rollups import (TBD_LABEL, category_summary, repair_rollup,
                                    support_rollup, surface_rollup)
from fieldops.session import materialize, temporary_copies
from fieldops.sources.tables import Tables


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select("job_id", *[F.col(c).alias(f"{prefix}{c}") for c in df.columns
                                 if c != "job_id"])


def _without_test_users(cfg: ReportConfig) -> bool:
    return cfg.corrected or cfg.exclude_test_users


def _shared(t: Tables, cfg: ReportConfig) -> DataFrame:
    return shared_measures(t, cfg.as_of, _without_test_users(cfg))


def _blank(*names: str):
    return [F.lit("").alias(n) for n in names]


def _select_layout(df: DataFrame, layout) -> DataFrame:
    return df.select(*layouts.columns(layout))


def surface_report(t: Tables, cfg: ReportConfig = ReportConfig(),
                   measures: DataFrame | None = None) -> DataFrame:
    """One line per eligible job with surface or repair work: surface roll-up,
    support roll-up and the repair names and year beside it.

    ``measures`` is the shared per-work-order table (``shared_measures``); it is
    built and written here when not given."""
    t = chosen_work_orders(t, cfg)
    m = _shared(t, cfg) if measures is None else measures
    st = _prefixed(surface_rollup(t, cfg, measures=m), "st_")
    ss = _prefixed(support_rollup(t, cfg, measures=m), "ss_")
    r = _prefixed(category_summary(t, config.REPAIR, cfg, measures=m), "r_").withColumnRenamed(
        "r_names", "r_services")
    out = (project_header(t).join(st, "job_id", "left").join(ss, "job_id", "left")
           .join(r, "job_id", "left")
           .where(F.col("st_wo_count").isNotNull() | F.col("r_completion_year").isNotNull()))
    out = out.select("*", *_blank("ns_inv_yr", "st_rev_1", "st_rev_2", "st_rev_3",
                                  "st_mat_cost", "st_labor_cost_each", "st_equip_cost_each",
                                  "ss_labor_cost_each", "spacer", "st_revenue", "st_cost",
                                  "st_gm", "st_gm_pct"))
    out = out.withColumn("st_labor_cost", F.lit(""))
    return _select_layout(out, layouts.SURFACE_REPORT).orderBy("job_id")


def repair_report(t: Tables, cfg: ReportConfig = ReportConfig(),
                  measures: DataFrame | None = None) -> DataFrame:
    """One line per eligible job with repair work, with the surface names and year."""
    t = chosen_work_orders(t, cfg)
    m = _shared(t, cfg) if measures is None else measures
    r = _prefixed(repair_rollup(t, cfg, style="repair", measures=m), "r_")
    s = _prefixed(category_summary(t, config.SURFACE, cfg, measures=m), "s_").withColumnRenamed(
        "s_names", "s_services")
    out = project_header(t).join(r, "job_id", "inner").join(s, "job_id", "left")
    out = out.select("*", *_blank("ns_inv_yr2", "r_rev_1", "r_rev_2", "r_rev_3", "r_rev_4",
                                  "r_mat_cost", "r_labor_cost_each", "r_equip_cost_each",
                                  "spacer", "r_revenue", "r_cost", "r_gm", "r_gm_pct"))
    return _select_layout(out, layouts.REPAIR_REPORT).orderBy("job_id")


def combined_report(t: Tables, cfg: ReportConfig = ReportConfig(),
                    measures: DataFrame | None = None) -> DataFrame:
    """One line per eligible job with surface or repair work, all three categories."""
    t = chosen_work_orders(t, cfg)
    m = _shared(t, cfg) if measures is None else measures
    st = _prefixed(surface_rollup(t, cfg, id_style="list", measures=m), "st_")
    ss = _prefixed(support_rollup(t, cfg, measures=m), "ss_").drop("ss_labor_cost")
    r = _prefixed(repair_rollup(t, cfg, style="combined", measures=m), "r_")
    if "r_id_list" not in r.columns:
        r = r.withColumn("r_id_list", F.concat_ws(", ", "r_id_1", "r_id_2", "r_id_3", "r_id_4"))
    out = (project_header(t).join(st, "job_id", "left").join(ss, "job_id", "left")
           .join(r, "job_id", "left")
           .where(F.col("st_wo_count").isNotNull() | F.col("r_wo_count").isNotNull())
           .withColumn("ss_labor_cost", F.lit("")))
    return _select_layout(out, layouts.COMBINED_REPORT).orderBy("job_id")


def margin_worksheet(t: Tables, cfg: ReportConfig = ReportConfig(),
                     leading_blank: bool = False,
                     measures: DataFrame | None = None) -> DataFrame:
    """Header and surface completion year (dates compared as dates) of eligible jobs
    with live surface or repair work; the money columns are left blank for entry.
    With ``measures`` (the shared per-work-order table) the year is read from it."""
    t = chosen_work_orders(t, cfg)
    if measures is None:
        year = category_completion_year(t, config.SURFACE, cfg.as_of, compare="date")
    else:
        year = (measures.where(in_set("category", config.SURFACE)).groupBy("job_id")
                .agg(completion_aggs("date").alias("completion_year")))
    jobs = eligible_jobs(t).join(jobs_with_field_work(t), "job_id", "left_semi")
    out = (project_header(t, jobs).join(year, "job_id", "left")
           .withColumn("completion_year", F.coalesce("completion_year", F.lit(""))))
    money = ["ns_inv_yr", "st_revenue", "st_cost", "st_gm", "st_gm_pct", "repair_rev",
             "repair_cost", "repair_gm", "repair_gm_pct", "ttl_revenue", "ttl_cost",
             "ttl_gm", "ttl_gm_pct"]
    out = out.select("*", *_blank(*money))
    if leading_blank:
        out = out.select("*", *_blank("blank_0", "blank_1", "blank_2", "blank_3"))
        return _select_layout(out, layouts.MARGIN_WORKSHEET)
    return out.select(*[c for c, _ in layouts.HEADER], "completion_year", *money).select(
        "job_id", "region", "sub_region_id", "location_id", "job_name", "stage_name",
        "estimator_name", "manager_name", "completion_year", *money)


def service_list(t: Tables) -> DataFrame:
    """Every work order, deleted ones included, with its status name and service
    abbreviation: id, status_name, service_abbrev, created_at, updated_at, deleted_at."""
    statuses = t.work_order_statuses.select(
        F.col("id").alias("work_order_status_id"), F.col("name").alias("status_name"))
    svc = t.services.select(F.col("id").alias("service_id"),
                                     F.col("abbreviation").alias("service_abbrev"))
    return (t.work_orders.join(statuses, "work_order_status_id", "left")
            .join(svc, "service_id", "left")
            .select("id", "status_name", "service_abbrev", "created_at", "updated_at",
                    "deleted_at"))


def busiest_estimator(t: Tables) -> DataFrame:
    """The estimator heading the most eligible jobs (ties: smallest id), one row."""
    return (eligible_jobs(t).where(F.col("estimator_id").isNotNull())
            .groupBy("estimator_id").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), "estimator_id").limit(1).select("estimator_id"))


def _estimator_jobs(t: Tables, estimator_id) -> DataFrame:
    jobs = eligible_jobs(t)
    if estimator_id is None:
        return jobs.join(F.broadcast(busiest_estimator(t)), "estimator_id", "left_semi")
    if estimator_id == "all":
        return jobs
    return jobs.where(F.col("estimator_id") == estimator_id)


def work_order_report(t: Tables, cfg: ReportConfig = ReportConfig(),
                      estimator_id: int | str | None = None) -> DataFrame:
    """Per-work-order detail for one estimator's eligible jobs, every category.

    As printed, a work order repeats once per live spec times once per
    subcontractor row (deleted ones included); corrected, it appears once with
    the newest live spec and the newest live subcontractor row's completion
    label.  ``estimator_id=None`` picks the estimator with the most eligible
    jobs; 'all' reports every estimator (with an estimator_id column).
    """
    t = chosen_work_orders(t, cfg)
    est = estimator_id if estimator_id is not None else cfg.estimator_id
    jobs = _estimator_jobs(t, est)
    if est is None:
        # Chosen once and written: every part of the report reads the same few jobs.
        jobs = materialize(jobs, "report_jobs")
    header = project_header(t, jobs)
    if est == "all":
        header = header.join(jobs.select("job_id", "estimator_id"), "job_id")
    spec_rows = None
    if not cfg.corrected:
        # Written once: the measures and the printed rows read the same parsed documents.
        shown = scoped_work_orders(t).join(jobs.select("job_id"), "job_id", "left_semi")
        spec_rows = materialize(spec_row_measures(t, shown), "report_specs")
    m = work_order_measures(t, cfg.as_of, with_subcontractors=True,
                            jobs=None if est == "all" else jobs,
                            exclude_test_users=_without_test_users(cfg), spec_rows=spec_rows)
    if cfg.corrected:
        rows = m.select("*", F.col("sq_newest").alias("rep_area"),
                        F.when(F.col("category") == 4,
                               F.coalesce("sub_tcd", F.lit(TBD_LABEL)))
                        .otherwise(F.coalesce("tcd_newest_live", F.lit(TBD_LABEL)))
                        .alias("tcd"))
    else:
        printed = spec_rows.where(~F.col("deleted")).select(
            "spec_id", "work_order_id", F.col("sq_ft").alias("rep_area"), F.col("tcd").alias("spec_tcd"))
        subs = t.work_order_subcontractors.select(
            "work_order_id", F.col("tcd_qtr"), F.col("tcd_year"))
        rows = (m.join(printed, "work_order_id", "left").join(subs, "work_order_id", "left")
                .withColumn("tcd", F.when(
                    F.col("category") == 4,
                    F.concat(F.coalesce("tcd_qtr", F.lit(config.TBD)), F.lit(" - "),
                             F.coalesce("tcd_year", F.lit(config.TBD))))
                    .otherwise(F.coalesce("spec_tcd", F.lit(TBD_LABEL)))))
    # Corrected, every specified value comes from the newest live specification.
    which = "newest" if cfg.corrected else "all"
    finished = in_set("work_order_status_id", config.FINISHED_STATUSES)
    year = F.when(F.col("next_date").isNull() & finished & F.col("last_date").isNotNull(),
                  F.substring("last_date_text", -4, 4)).otherwise(F.lit(""))
    out = rows.select(
        "job_id", "work_order_id", "category", F.col("abbreviation").alias("service_name"),
        "status_name", "tcd", year.alias("completion_year"), "rep_area",
        F.col(f"crack_{which}").alias("crack_ft"),
        F.when(F.col("service_id") == config.CCJ_SERVICE,
               F.coalesce(f"ccj_{which}", F.lit(0.0))).alias("ccj_ft"),
        F.col("total_all").alias("act_qty"), F.col(f"est_{which}").alias("est_material"),
        F.col("act_live_all").alias("act_material"),
        percent_text("act_live_all", f"est_{which}").alias("pct_complete"),
        F.col("active_tasks").alias("task_count"), F.col("labor_all").alias("labor_hours"),
        "equipment", "sub_revenue", "sub_cost",
        F.coalesce("last_date_text", F.lit(config.NO_LAST_DATE)).alias("last_wo"),
        F.coalesce("next_date_text", F.lit(config.NO_NEXT_DATE)).alias("next_wo"))
    out = header.join(out, "job_id", "inner")
    cols = layouts.columns(layouts.WORK_ORDER_REPORT)
    if est == "all":
        cols = ["estimator_id"] + cols
    return out.select(*cols).orderBy("job_id", "category", "work_order_id")


def export_csv(df: DataFrame, layout, path: str) -> None:
    """Write a report as CSV under its printed headers (repeated and one-space
    names kept, whitespace preserved).  A quote inside a value is doubled, as CSV readers
    expect."""
    headers = [h for _, h in layout]
    cols = [c for c, _ in layout]
    (df.select(*[F.col(c) for c in cols]).toDF(*headers)
     .write.mode("overwrite")
     .option("header", True)
     .option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def report_bundle(t: Tables, cfg: ReportConfig, out_dir: str) -> dict[str, DataFrame]:
    """Write the surface report, repair report, margin worksheet (without its
    leading blank column) and service list from one report time, each to its own
    folder under ``out_dir``; returns the four results read back."""
    t = chosen_work_orders(t, cfg)
    spark = t.spark
    with temporary_copies(spark):
        m = _shared(t, cfg)
        results = {
            "surface_report": surface_report(t, cfg, measures=m),
            "repair_report": repair_report(t, cfg, measures=m),
            "margin_worksheet": margin_worksheet(t, cfg, measures=m),
            "service_list": service_list(t),
        }
        for name, df in results.items():
            df.write.mode("overwrite").parquet(os.path.join(out_dir, name))
    return {name: spark.read.parquet(os.path.join(out_dir, name)) for name in results}


def bundle_row_counts(results: dict[str, DataFrame]) -> DataFrame:
    """One row per report of a bundle: report, row_count."""
    parts = [df.groupBy().agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("report"), "row_count")
             for name, df in results.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
