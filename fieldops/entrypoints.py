"""Ready-to-run jobs: each takes a SparkSession and the folder holding the
source tables, and returns the result DataFrame with default parameters.

The report time defaults to 2025-01-01 00:00:00; the detail report's
estimator defaults to the one heading the most eligible jobs.  Jobs that
maintain or export tables write under the session's shared checkpoint folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops import config
from fieldops.config import ReportConfig
from fieldops.operators import (completion, counts, dates, equipment, header, labor, material,
                                ranking, scope, specs, subcontractors, timesheets)
from fieldops.plans import (base, books, job_groups, layouts, performance, planning, reports,
                            rollups)
from fieldops.session import shared_dir, temporary_copies
from fieldops.sources.tables import Tables, load_tables, source_load as _source_load
from fieldops.streaming import measures_table

AS_OF = config.DEFAULT_AS_OF
CFG = ReportConfig(as_of=AS_OF)
CFG_FIXED = ReportConfig(as_of=AS_OF, corrected=True)


def _t(spark: SparkSession, path: str) -> Tables:
    return load_tables(spark, path)


def _run_dir(spark: SparkSession, name: str) -> str:
    return shared_dir(spark, "fieldops", name, uuid.uuid4().hex)


# Sources -------------------------------------------------------------------

def source_load(spark, path): return _source_load(_t(spark, path))


# Work-order measures ---------------------------------------------------------

def in_scope_work_orders(spark, path): return scope.in_scope_work_orders(_t(spark, path))
def excluded_work_orders(spark, path): return scope.excluded_work_orders(_t(spark, path))
def jobs_with_field_work(spark, path): return scope.jobs_with_field_work(_t(spark, path))
def next_work_date(spark, path): return dates.next_work_date(_t(spark, path), AS_OF)
def last_work_date(spark, path): return dates.last_work_date(_t(spark, path), AS_OF)
def punch_minutes(spark, path): return labor.punch_minutes(_t(spark, path))
def crew_timesheets(spark, path): return timesheets.crew_timesheets(_t(spark, path))
def labor_hours(spark, path): return labor.labor_hours(_t(spark, path))


def labor_hours_excluding_test_users(spark, path):
    """Labor hours per work order with punches by crew test accounts removed."""
    return labor.labor_hours(_t(spark, path), exclude_test_users=True)
def completed_material(spark, path): return material.completed_material(_t(spark, path))
def total_material(spark, path): return material.total_material(_t(spark, path))
def adjusted_location_totals(spark, path): return material.adjusted_location_totals(_t(spark, path))
def equipment_deployments(spark, path): return equipment.equipment_deployments(_t(spark, path))
def distinct_equipment(spark, path): return equipment.distinct_equipment(_t(spark, path))
def work_order_count(spark, path): return counts.work_order_count(_t(spark, path))
def task_count(spark, path): return counts.task_count(_t(spark, path))
def percent_complete(spark, path): return job_groups.percent_complete(_t(spark, path))
def work_order_completion_year(spark, path):
    return completion.work_order_completion_year(_t(spark, path), AS_OF)
def work_order_tcd(spark, path): return job_groups.work_order_tcd(_t(spark, path))
def work_order_base(spark, path): return base.work_order_base(_t(spark, path), AS_OF)


# Specification documents -----------------------------------------------------

def latest_spec(spark, path): return specs.latest_spec(_t(spark, path))
def spec_areas(spark, path): return specs.spec_areas(_t(spark, path))
def estimated_material(spark, path): return specs.estimated_material(_t(spark, path))
def estimated_material_newest(spark, path): return specs.estimated_material_newest(_t(spark, path))
def crack_joint_length(spark, path): return specs.crack_joint_length(_t(spark, path))
def crack_joint_length_newest(spark, path): return specs.crack_joint_length_newest(_t(spark, path))
def specified_area(spark, path): return specs.specified_area(_t(spark, path))
def target_completion(spark, path): return specs.target_completion(_t(spark, path))
def spec_fan_out(spark, path): return specs.spec_fan_out(_t(spark, path))
def scope_changes(spark, path): return specs.scope_changes(_t(spark, path))


def spec_document_check(spark, path):
    """Unreadable spec documents, written to a quarantine table and read back."""
    out = os.path.join(_run_dir(spark, "quarantine"), "work_order_services_json")
    specs.spec_document_check(_t(spark, path)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# Subcontractors ----------------------------------------------------------------

def subcontractor_amounts(spark, path): return subcontractors.subcontractor_amounts(_t(spark, path))
def subcontractor_totals(spark, path): return subcontractors.subcontractor_totals(_t(spark, path))
def subcontractor_tcd(spark, path): return subcontractors.subcontractor_tcd(_t(spark, path))


# Headers, ranks, names -----------------------------------------------------------

def project_header(spark, path): return header.project_header(_t(spark, path))
def user_display_names(spark, path): return header.user_display_names(_t(spark, path))
def work_order_priority(spark, path): return ranking.work_order_priority(_t(spark, path))
def service_names(spark, path): return ranking.service_names(_t(spark, path))
def work_order_ids(spark, path): return ranking.work_order_ids(_t(spark, path))
def lead_work_order(spark, path): return ranking.lead_work_order(_t(spark, path), as_of=AS_OF)
def category_completion_year(spark, path):
    return completion.category_completion_year(_t(spark, path), as_of=AS_OF)
def completion_year_disagreement(spark, path):
    return completion.completion_year_disagreement(_t(spark, path), AS_OF)


# Per-job summaries ---------------------------------------------------------------

def job_work_order_counts(spark, path): return job_groups.job_work_order_counts(_t(spark, path))
def job_category_labor(spark, path): return job_groups.job_category_labor(_t(spark, path))
def job_task_counts(spark, path): return job_groups.job_task_counts(_t(spark, path))
def job_work_dates(spark, path): return job_groups.job_work_dates(_t(spark, path), AS_OF)
def job_equipment(spark, path): return equipment.job_equipment(_t(spark, path))
def job_material_progress(spark, path): return job_groups.job_material_progress(_t(spark, path))
def job_repair_area(spark, path): return rollups.job_repair_area(_t(spark, path))
def support_dates_as_written(spark, path):
    return job_groups.support_dates_as_written(_t(spark, path), AS_OF)


def job_support_summary(spark, path):
    """Support work per job as the reports show it."""
    return rollups.support_rollup(_t(spark, path), CFG).drop("labor_cost")


def _surface_printed(spark, path, with_material=False):
    return job_groups.surface_as_written(_t(spark, path), AS_OF, with_material)


def surface_labor_as_written(spark, path):
    return _surface_printed(spark, path).select("job_id", "labor_hours")


def surface_task_count_as_written(spark, path):
    return _surface_printed(spark, path).select("job_id", "task_count")


def surface_id_slots_as_written(spark, path):
    return _surface_printed(spark, path).select("job_id", "id_1", "id_2", "id_3")


def surface_progress_as_written(spark, path):
    return _surface_printed(spark, path, with_material=True).select(
        "job_id", "rep_area", "act_qty", "est_sum", "act_sum", "pct_complete")


# Margins and production --------------------------------------------------------------

def job_margin(spark, path): return performance.job_margin(_t(spark, path))
def monthly_production(spark, path): return performance.monthly_production(_t(spark, path))


# Planning and accounting ---------------------------------------------------------------

def crew_demand(spark, path): return planning.crew_demand(_t(spark, path), AS_OF)
def material_demand(spark, path): return planning.material_demand(_t(spark, path), AS_OF)
def unbilled_work(spark, path): return books.unbilled_work(_t(spark, path), AS_OF)
def period_adjustments(spark, path): return books.period_adjustments(_t(spark, path))
def report_reconciliation(spark, path): return books.report_reconciliation(_t(spark, path))


# Roll-ups --------------------------------------------------------------------------

def surface_rollup(spark, path): return rollups.surface_rollup(_t(spark, path), CFG)
def support_rollup(spark, path): return rollups.support_rollup(_t(spark, path), CFG)
def repair_rollup(spark, path): return rollups.repair_rollup(_t(spark, path), CFG)
def category_summary(spark, path): return rollups.category_summary(_t(spark, path), cfg=CFG)


# Reports -------------------------------------------------------------------------------

def surface_report(spark, path): return reports.surface_report(_t(spark, path), CFG)
def surface_report_corrected(spark, path): return reports.surface_report(_t(spark, path), CFG_FIXED)
def repair_report(spark, path): return reports.repair_report(_t(spark, path), CFG)
def repair_report_corrected(spark, path): return reports.repair_report(_t(spark, path), CFG_FIXED)
def combined_report(spark, path): return reports.combined_report(_t(spark, path), CFG)
def combined_report_corrected(spark, path):
    return reports.combined_report(_t(spark, path), CFG_FIXED)
def margin_worksheet(spark, path): return reports.margin_worksheet(_t(spark, path), CFG)
def service_list(spark, path): return reports.service_list(_t(spark, path))
def work_order_report(spark, path): return reports.work_order_report(_t(spark, path), CFG)
def work_order_report_corrected(spark, path):
    return reports.work_order_report(_t(spark, path), CFG_FIXED)


def work_order_report_all_estimators(spark, path):
    """The detail report for every estimator at once, written partitioned by
    estimator and read back."""
    out = os.path.join(_run_dir(spark, "work_order_report"), "by_estimator")
    with temporary_copies(spark):
        df = reports.work_order_report(_t(spark, path), CFG, estimator_id="all")
        df.write.mode("overwrite").partitionBy("estimator_id").parquet(out)
    return spark.read.parquet(out)


def work_order_report_row_counts(spark, path):
    t = _t(spark, path)
    return job_groups.work_order_report_row_counts(t, reports.busiest_estimator(t))


def report_bundle(spark, path):
    """Surface report, repair report, margin worksheet and service list from one
    report time, each written to its own folder; one row count per result."""
    results = reports.report_bundle(_t(spark, path), CFG, _run_dir(spark, "bundle"))
    return reports.bundle_row_counts(results)


def report_export(spark, path):
    """Every report exported as CSV under its printed headers; returns, per report,
    the header line read back from the file and the number of data rows."""
    t = _t(spark, path)
    out = _run_dir(spark, "export")
    with temporary_copies(spark):
        m = base.shared_measures(t, CFG.as_of)
        made = {
            "work_order_report": reports.work_order_report(t, CFG),
            "surface_report": reports.surface_report(t, CFG, measures=m),
            "repair_report": reports.repair_report(t, CFG, measures=m),
            "combined_report": reports.combined_report(t, CFG, measures=m),
            "margin_worksheet": reports.margin_worksheet(t, CFG, leading_blank=True),
            "service_list": reports.service_list(t),
        }
        for name, df in made.items():
            reports.export_csv(df, layouts.LAYOUTS[name], os.path.join(out, name))
    headers, counts = [], []
    for name in made:
        target = os.path.join(out, name)
        header_line = ",".join(h if "," not in h else f'"{h}"' for _, h in layouts.LAYOUTS[name])
        headers.append(spark.read.text(target).groupBy().agg(
            F.count(F.when(F.col("value") == header_line, 1)).alias("header_lines"))
            .select(F.lit(name).alias("report"), F.lit(header_line).alias("header"),
                    F.lit(len(layouts.LAYOUTS[name])).alias("columns"), "header_lines"))
        # Rows as a CSV reader sees them: a name may hold a line break.
        counts.append(spark.read.csv(target, header=True, multiLine=True, escape='"')
                      .groupBy().agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("report"), "rows"))
    result, rows = reduce(DataFrame.unionByName, headers), reduce(DataFrame.unionByName, counts)
    result = result.join(rows, "report")
    return result


def work_order_measures_table(spark, path):
    """Merge fresh per-work-order measures into the keyed table and return it.  Each
    source folder has its own table."""
    source = hashlib.sha256(os.path.normpath(path).encode()).hexdigest()[:16]
    target = shared_dir(spark, "fieldops", "tables", "work_order_measures", source)
    measures_table.merge_measures(_t(spark, path), target, AS_OF)
    return measures_table.read_measures_table(spark, target)


def flagship(spark: SparkSession, path: str) -> DataFrame:
    """The combined one-line report, the most complete report."""
    return combined_report(spark, path)


