"""Plan checks: every job stays in Spark's built-in operators, with no Python
evaluation, no cartesian product, no unpartitioned window, and pruned scans."""

import os
import re

import pytest

from fieldops import entrypoints

HEAVY = ["combined_report", "surface_report", "repair_report", "work_order_report",
         "margin_worksheet", "labor_hours", "estimated_material", "job_material_progress",
         "work_order_ids", "lead_work_order", "spec_areas"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", HEAVY)
def test_plan_is_jvm_only(spark, data_root, name):
    df = getattr(entrypoints, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_text(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plan contains {bad}"
    # Every window is partitioned by a key.
    for m in re.finditer(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert m.group(1).strip(), f"{name} has a window without a partition key"


def test_scans_prune_columns(spark, data_root):
    df = entrypoints.labor_hours(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_text(df)
    schema = re.search(r"timeclock\.parquet.*?ReadSchema: struct<([^>]*)>", plan, re.S)
    assert schema, plan
    cols = {c.split(":")[0] for c in schema.group(1).split(",")}
    assert cols == {"task_id", "in", "out", "deleted_at"}


def test_measures_scan_each_child_table_once(spark, data_root):
    from collections import Counter

    from fieldops.plans.base import work_order_measures
    from fieldops.sources.tables import load_tables
    t = load_tables(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_text(work_order_measures(t, any_service=True))
    scans = Counter(re.findall(r"FileScan parquet .*?/(\w+)\.parquet\]", plan))
    for table in ("tasks", "task_material", "timeclock", "work_order_services_json"):
        assert scans[table] == 1, (table, scans)


@pytest.mark.parametrize("name", ["support_rollup", "surface_labor_as_written",
                                  "surface_task_count_as_written"])
def test_labor_summaries_do_not_read_material(spark, data_root, name):
    df = getattr(entrypoints, name)(spark, os.path.join(data_root, "sf0.001"))
    assert "task_material.parquet" not in plan_text(df)


def test_detail_report_parses_each_document_once(spark, data_root, monkeypatch):
    from fieldops.plans import reports
    plans = []

    def kept(df, name="table", write=reports.materialize):
        plans.append(plan_text(df))
        return write(df, name)
    monkeypatch.setattr(reports, "materialize", kept)
    plans.append(plan_text(entrypoints.work_order_report(spark, os.path.join(data_root, "sf0.001"))))
    scans = [p for p in plans if "work_order_services_json.parquet" in p]
    assert len(scans) == 1 and scans[0].count("work_order_services_json.parquet]") == 1


def test_copies_go_with_their_report(spark, data_root):
    from fieldops.session import materialize, shared_dir, temporary_copies

    def copies():
        root = shared_dir(spark, "fieldops", "materialized")
        return set(os.listdir(root)) if os.path.isdir(root) else set()

    folder = os.path.join(data_root, "sf0.001")
    before = copies()
    with temporary_copies(spark):
        running = materialize(spark.range(5), "running")
        entrypoints.report_bundle(spark, folder).collect()
        # The finished bundle took its own copies along, not those of the report around it.
        assert len(copies() - before) == 1 and running.count() == 5
    assert copies() == before
