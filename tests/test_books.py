"""Laws that tie the planning and accounting jobs to the tables and to other jobs."""

import os

import pytest
from pyspark.sql import functions as F

from fieldops import entrypoints as jobs

SOURCES = {"labor": "timeclock", "material": "task_material", "invoices": "invoices",
           "subcontracts": "work_order_subcontractors"}


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_every_source_row_is_accounted_for(spark, folder):
    got = {r.source: r.n for r in jobs.report_reconciliation(spark, folder).groupBy("source").agg(
        F.sum("row_count").alias("n")).collect()}
    for source, table in SOURCES.items():
        assert got[source] == spark.read.parquet(f"{folder}/{table}.parquet").count()


def test_postings_add_up_to_the_production_of_each_month(spark, folder):
    posted = {r.work_month: (r.h, r.m) for r in jobs.period_adjustments(spark, folder).groupBy("work_month").agg(
        F.sum(F.col("hours_added") - F.col("hours_removed")).alias("h"),
        F.sum(F.col("material_added") - F.col("material_removed")).alias("m")).collect()}
    made = jobs.monthly_production(spark, folder).groupBy("month").agg(
        F.sum("labor_hours").alias("h"), F.sum("material").alias("m")).collect()
    assert made
    for r in made:
        assert posted[r.month] == pytest.approx((r.h, r.m), abs=1e-6)


def test_last_version_is_the_newest_specification(spark, folder):
    last = {r.work_order_id: r.s for r in jobs.scope_changes(spark, folder).groupBy("work_order_id").agg(
        F.max_by("spec_id", "version").alias("s")).collect()}
    newest = {r.work_order_id: r.id for r in jobs.latest_spec(spark, folder).collect()}
    assert last and all(newest[w] == s for w, s in last.items())


def test_unbilled_work_is_in_scope_and_waits(spark, folder):
    rows = jobs.unbilled_work(spark, folder)
    scope = jobs.in_scope_work_orders(spark, folder)
    assert rows.count() > 0 and rows.join(scope, "work_order_id", "left_anti").count() == 0
    assert rows.where("days_waiting <= 0 or cost is null").count() == 0
