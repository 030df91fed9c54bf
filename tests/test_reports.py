"""Hand-computed report cases (fan-out, repeated task counts, text dates, row
multiplication) on small built tables, plus layouts and invariants."""

import csv
import glob
import os

import pytest
from pyspark.sql import functions as F

from builders import job, tables, ts
from compare import compare_frames
from fieldops import config
from fieldops.config import ReportConfig
from fieldops.operators import completion, counts, labor
from fieldops.plans import base, job_groups, layouts, reports, rollups
from fieldops.sources.tables import load_tables

AS_OF = config.DEFAULT_AS_OF


@pytest.fixture(scope="module")
def small(spark):
    """Job 1: two surface work orders of one service with 2 and 3 active tasks, one spec each.
    Job 2: one surface work order with two spec rows (one deleted) and 8 punched hours.
    Job 3: two finished surface work orders last worked 12-01-2022 and 01-15-2024.
    Job 4: support work orders last worked on the same two dates.
    Job 5: a work order with two live specs and one live plus one deleted subcontractor row."""
    wos = [dict(id=11, job_id=1, service_id=9, work_order_status_id=2),
           dict(id=12, job_id=1, service_id=9, work_order_status_id=2),
           dict(id=21, job_id=2, service_id=10, work_order_status_id=2),
           dict(id=31, job_id=3, service_id=9, work_order_status_id=3),
           dict(id=32, job_id=3, service_id=10, work_order_status_id=7),
           dict(id=41, job_id=4, service_id=5, work_order_status_id=2),
           dict(id=42, job_id=4, service_id=5, work_order_status_id=2),
           dict(id=51, job_id=5, service_id=7, work_order_status_id=2)]
    tasks = ([dict(id=100 + i, work_order_id=11, task_status_id=1, date=ts("2023-05-01"))
              for i in range(2)]
             + [dict(id=110 + i, work_order_id=12, task_status_id=2, date=ts("2023-05-02"))
                for i in range(3)]
             + [dict(id=119, work_order_id=12, task_status_id=8, date=ts("2023-05-03"))]
             + [dict(id=120, work_order_id=21, task_status_id=1, date=ts("2023-06-01"))]
             + [dict(id=130, work_order_id=31, task_status_id=1, date=ts("2022-12-01")),
                dict(id=131, work_order_id=32, task_status_id=1, date=ts("2024-01-15")),
                dict(id=140, work_order_id=41, task_status_id=1, date=ts("2022-12-01")),
                dict(id=141, work_order_id=42, task_status_id=1, date=ts("2024-01-15")),
                dict(id=150, work_order_id=51, task_status_id=1, date=ts("2024-02-01"))])
    specs = [dict(id=1, work_order_id=11, service_id=9, fields="{}", updated_at=ts("2023-01-01")),
             dict(id=2, work_order_id=12, service_id=9, fields="{}", updated_at=ts("2023-01-01")),
             dict(id=3, work_order_id=21, service_id=10, fields="{}", updated_at=ts("2023-01-01")),
             dict(id=4, work_order_id=21, service_id=10, fields="{}", updated_at=ts("2023-02-01"),
                  deleted_at=ts("2023-03-01")),
             dict(id=5, work_order_id=51, service_id=7, fields="{}", updated_at=ts("2023-01-01")),
             dict(id=6, work_order_id=51, service_id=7, fields="{}", updated_at=ts("2023-01-02"))]
    subs = [dict(id=1, work_order_id=51, bid="100", tcd_qtr="Q1", tcd_year="2024"),
            dict(id=2, work_order_id=51, bid="50", tcd_qtr="Q2", tcd_year="2024",
                 deleted_at=ts("2024-01-01"))]
    punches = [dict(id=1, task_id=120, user_id=1, **{"in": ts("2023-06-01 08:00:00"),
                                                    "out": ts("2023-06-01 16:00:00")})]
    return tables(spark, jobs=[job(i) for i in range(1, 6)], work_orders=wos, tasks=tasks,
                  work_order_services_json=specs, work_order_subcontractors=subs,
                  timeclock=punches, users=[dict(id=1, first_name="Ana", last_name="Ruiz")])


def _by_job(df, col):
    return {r["job_id"]: r[col] for r in df.collect()}


def test_task_count_repeats_per_base_row_as_written(small):
    written = _by_job(job_groups.surface_as_written(small, AS_OF), "task_count")
    assert written[1] == 10
    once = {(r["job_id"], r["category_group"]): r["task_count"]
            for r in job_groups.job_task_counts(small).collect()}
    assert once[(1, "surface")] == 5


def test_labor_counted_once_per_spec_row_as_written(small):
    assert labor.labor_hours(small).collect()[0]["labor_hours"] == 8.0
    assert _by_job(job_groups.surface_as_written(small, AS_OF), "labor_hours")[2] == 16.0
    fixed = rollups.surface_rollup(small, ReportConfig(corrected=True))
    assert _by_job(fixed, "labor_hours")[2] == 8.0


def test_id_slots_repeat_fanned_work_orders(small):
    slots = {r["job_id"]: (r["id_1"], r["id_2"], r["id_3"])
             for r in job_groups.surface_as_written(small, AS_OF).collect()}
    assert slots[2] == ("21", "21", None)
    assert slots[1] == ("11", "12", None)


def test_completion_year_text_versus_date(small):
    text = _by_job(completion.category_completion_year(small, compare="text"), "completion_year")
    date = _by_job(completion.category_completion_year(small, compare="date"), "completion_year")
    assert (text[3], date[3]) == ("2022", "2024")
    # Job 1's work orders are not finished.
    assert text[1] == date[1] == ""
    diff = completion.completion_year_disagreement(small).collect()
    assert [(r["job_id"], r["year_text"], r["year_date"]) for r in diff] == [(3, "2022", "2024")]


def test_support_dates_are_text_maxima(small):
    got = {r["job_id"]: (r["last_text"], r["next_text"])
           for r in job_groups.support_dates_as_written(small, AS_OF).collect()}
    assert got[4] == ("12-01-2022", " ")
    fixed = rollups.support_rollup(small, ReportConfig(corrected=True))
    assert _by_job(fixed, "last_wo")[4] == "01-15-2024"


def test_detail_report_rows_multiply(small):
    counts_ = {r["work_order_id"]: r["rows"]
               for r in job_groups.work_order_report_row_counts(small, 1).collect()}
    assert counts_[51] == 4 and counts_[11] == 1
    written = reports.work_order_report(small, ReportConfig(), estimator_id=1)
    assert written.where(F.col("work_order_id") == 51).count() == 4
    fixed = reports.work_order_report(small, ReportConfig(corrected=True), estimator_id=1)
    rows = fixed.where(F.col("work_order_id") == 51).collect()
    assert len(rows) == 1 and rows[0]["sub_cost"] == 100.0


def test_work_order_count_rules(spark):
    """Three surface work orders, two of one service; only one has a task that is not cancelled."""
    t = tables(spark, jobs=[job(1)], work_orders=[
        dict(id=11, job_id=1, service_id=9), dict(id=12, job_id=1, service_id=9),
        dict(id=13, job_id=1, service_id=10)], tasks=[
        dict(id=1, work_order_id=11, task_status_id=1), dict(id=2, work_order_id=12, task_status_id=8)])
    got = {rule: _by_job(counts.work_order_count(t, config.SURFACE, rule), "wo_count")
           for rule in ("all", "largest_per_service", "with_active_task")}
    assert got == {"all": {1: 3}, "largest_per_service": {1: 2}, "with_active_task": {1: 1}}


@pytest.fixture(scope="module")
def two_specs(spark):
    """One surface work order with an old and a new specification (100 and 200 units), 100 units
    placed, one hour by a crew member and two by a test account; and a repair work order with
    material placed on a live and a deleted row.  All values are made up for the tests."""
    def areas(rate):
        return '{"areaDetails": [{"area_sq_ft_total": "1000", "area_app_rate": "%s"}]}' % rate
    crack = '{"areaDetails": [{"area_type": "crack", "area_length": "%s", "area_est_box_count": "10"}]}'
    day = ts("2023-05-01")
    return tables(
        spark, jobs=[job(1, name='Lot "A", north\nside')],
        users=[dict(id=1, first_name="Ann", last_name="Lee"), dict(id=8, first_name="Test", last_name="One")],
        work_orders=[dict(id=11, job_id=1, service_id=10, work_order_status_id=2),
                     dict(id=12, job_id=1, service_id=7, work_order_status_id=2)],
        tasks=[dict(id=101, work_order_id=11, task_status_id=1, date=day, material_complete=day),
               dict(id=102, work_order_id=12, task_status_id=1, date=day, material_complete=day)],
        task_material=[dict(id=1, task_id=101, material_id=501, actual=100.0),
                       dict(id=2, task_id=102, material_id=502, actual=4.0),
                       dict(id=3, task_id=102, material_id=502, actual=3.0, deleted_at=day)],
        timeclock=[{"id": 1, "task_id": 101, "user_id": 1, "in": ts("2023-05-01 08:00"), "out": ts("2023-05-01 09:00")},
                   {"id": 2, "task_id": 101, "user_id": 8, "in": ts("2023-05-01 08:00"), "out": ts("2023-05-01 10:00")}],
        work_order_services_json=[
            dict(id=1, work_order_id=11, service_id=10, fields=areas(10), updated_at=ts("2023-01-01")),
            dict(id=2, work_order_id=11, service_id=10, fields=areas(5), updated_at=ts("2023-02-01")),
            dict(id=3, work_order_id=12, service_id=7, fields=crack % 30, updated_at=ts("2023-01-01")),
            dict(id=4, work_order_id=12, service_id=17, fields=crack % 12, updated_at=ts("2022-02-01"))])


def test_corrected_reports_agree(two_specs):
    cfg = ReportConfig(corrected=True)
    detail = {r["work_order_id"]: r for r in reports.work_order_report(two_specs, cfg, estimator_id=1).collect()}
    line = reports.surface_report(two_specs, cfg).first()
    assert detail[11]["est_material"] == 200.0 and detail[11]["pct_complete"] == "50%" == line["st_pct_complete"]
    # The test account's two hours count in the printed report only.
    assert detail[11]["labor_hours"] == line["st_labor_hours"] == 1.0
    assert reports.surface_report(two_specs).first()["st_labor_hours"] == 6.0  # three hours, two specifications


def test_repair_values_as_written(two_specs):
    """The repair report takes placed material from deleted rows (3 of 10) and crack feet from the
    newest specification.  The combined one takes live rows (4 of 10), counts the work order once per
    specification, and adds the crack feet of every repair specification, also of other services."""
    repair = rollups.repair_rollup(two_specs, ReportConfig(), style="repair").first()
    combined = rollups.repair_rollup(two_specs, ReportConfig(), style="combined").first()
    columns = ["wo_count", "pct_complete", "rep_area", "ccj", "act_qty", "task_count"]
    assert [repair[c] for c in columns] == [1, "30%", 30.0, 0.0, 4.0, 1]
    assert [combined[c] for c in columns] == [1, "40%", 42.0, 0.0, 8.0, 2]


def test_report_filters(two_specs):
    only = ReportConfig(services=frozenset({7}))
    detail = reports.work_order_report(two_specs, only, estimator_id=1).collect()
    assert {r["work_order_id"] for r in detail} == {12}
    assert reports.surface_report(two_specs, only).first()["st_wo_count"] is None
    assert reports.repair_report(two_specs, ReportConfig(categories=frozenset({1}))).count() == 0
    assert reports.combined_report(two_specs, only).first()["r_wo_count"] is not None


def test_export_reads_back_in_a_csv_reader(two_specs, tmp_path):
    path = str(tmp_path / "out")
    reports.export_csv(reports.surface_report(two_specs), layouts.LAYOUTS["surface_report"], path)
    rows = [r for f in glob.glob(f"{path}/*.csv") for r in csv.reader(open(f, newline=""))]
    assert len(rows) == 2 and 'Lot "A", north\nside' in rows[1] and len(rows[1]) == len(rows[0])


EXPECTED_WIDTHS = {"work_order_report": 28, "surface_report": 51, "repair_report": 44,
                   "combined_report": 52, "margin_worksheet": 26, "service_list": 6}


@pytest.mark.parametrize("name, width", sorted(EXPECTED_WIDTHS.items()))
def test_layout_widths(name, width):
    assert len(layouts.LAYOUTS[name]) == width


@pytest.fixture(scope="module")
def sf(spark, data_root):
    return load_tables(spark, os.path.join(data_root, "sf0.01"))


def test_reports_have_layout_columns(sf):
    cfg = ReportConfig()
    for name, df in [("surface_report", reports.surface_report(sf, cfg)),
                     ("repair_report", reports.repair_report(sf, cfg)),
                     ("combined_report", reports.combined_report(sf, cfg)),
                     ("work_order_report", reports.work_order_report(sf, cfg))]:
        assert df.columns == layouts.columns(layouts.LAYOUTS[name])


def test_corrected_detail_report_has_one_row_per_work_order(sf):
    df = reports.work_order_report(sf, ReportConfig(corrected=True))
    assert df.count() == df.select("work_order_id").distinct().count() > 0


def test_corrected_surface_year_equals_worksheet_year(sf):
    surface = reports.surface_report(sf, ReportConfig(corrected=True)).where(
        F.col("st_wo_count").isNotNull()).select("job_id", "st_completion_year")
    worksheet = reports.margin_worksheet(sf, ReportConfig()).select("job_id", "completion_year")
    joined = surface.join(worksheet, "job_id")
    assert joined.count() > 0
    assert joined.where(F.col("st_completion_year") != F.col("completion_year")).count() == 0


def test_corrected_repair_labor_agrees_between_reports(sf):
    cfg = ReportConfig(corrected=True)
    repair = reports.repair_report(sf, cfg).select("job_id", F.col("r_labor_hours").alias("a"))
    combined = reports.combined_report(sf, cfg).select("job_id", F.col("r_labor_hours").alias("b"))
    j = repair.join(combined, "job_id")
    assert j.count() > 0
    assert j.where(~F.col("a").eqNullSafe(F.col("b"))).count() == 0


def test_repartitioned_inputs_give_same_report(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    plain = reports.combined_report(load_tables(spark, path), ReportConfig())
    shuffled_tables = load_tables(spark, path)
    from fieldops.sources.tables import Tables
    frames = {n: shuffled_tables[n].repartition(7) for n in shuffled_tables}
    shuffled = reports.combined_report(Tables.from_frames(spark, frames), ReportConfig())
    # Labor is summed in exact tenths, so it matches exactly; material sums are
    # doubles whose last bits may depend on summation order.
    labor = [c for c in plain.columns if c.endswith("labor_hours")]
    assert plain.select("job_id", *labor).exceptAll(shuffled.select("job_id", *labor)).count() == 0
    assert not compare_frames(shuffled.toPandas(), plain.toPandas(), tol=1e-9)


def test_csv_export_keeps_printed_headers(spark, sf, tmp_path):
    out = str(tmp_path / "worksheet")
    df = reports.margin_worksheet(sf, ReportConfig(), leading_blank=True)
    reports.export_csv(df, layouts.MARGIN_WORKSHEET, out)
    part = sorted(glob.glob(os.path.join(out, "part-*.csv")))[0]
    with open(part, newline="") as fh:
        header = next(csv.reader(fh))
    assert header == [h for _, h in layouts.MARGIN_WORKSHEET]
    assert header.count("Blank") == 4
    back = spark.read.option("header", True).csv(out)
    assert back.count() == df.count()


def test_repair_area_paths_agree(sf):
    direct = rollups.job_repair_area(sf)
    shared = rollups.repair_area_from_measures(
        base.work_order_measures(sf, AS_OF, any_service=True))
    assert direct.count() > 0
    assert direct.exceptAll(shared).count() == 0 and shared.exceptAll(direct).count() == 0


def test_deployments_paths_agree(sf):
    from fieldops.operators import equipment
    standalone = {(r["job_id"], r["category_group"]): r["deployments"]
                  for r in equipment.job_equipment(sf).collect()}
    surface = {r["job_id"]: r["equipment"]
               for r in rollups.surface_rollup(sf, ReportConfig()).collect()}
    repair = {r["job_id"]: r["equipment"]
              for r in rollups.repair_rollup(sf, ReportConfig(), style="repair").collect()}
    for (job_id, group), n in standalone.items():
        assert (surface if group == "surface" else repair)[job_id] == n
    assert all(v is None for k, v in surface.items() if (k, "surface") not in standalone)


def test_fanned_base_rows_and_ranks(sf):
    every = base.work_order_base(sf, AS_OF)
    rows = every.where((F.col("variant") == "every_spec") & (F.col("category_group") == "surface"))
    per_wo = base.work_order_measures(sf, AS_OF).where(F.col("category") == 1)
    expected = per_wo.select(F.sum(F.greatest("n_specs_all", F.lit(1)))).first()[0]
    assert rows.count() == expected
    ranks = rows.select("job_id", "work_order_id", "rank").distinct()
    check = ranks.groupBy("job_id").agg(F.count(F.lit(1)).alias("n"), F.min("rank").alias("lo"),
                                        F.max("rank").alias("hi"),
                                        F.count_distinct("rank").alias("d"))
    assert check.where((F.col("lo") != 1) | (F.col("hi") != F.col("n"))
                       | (F.col("d") != F.col("n"))).count() == 0


def test_base_rows_add_up_to_the_roll_ups(sf):
    rows = base.work_order_base(sf, AS_OF)

    def per_job(variant, group, **sums):
        return (rows.where((F.col("variant") == variant) & (F.col("category_group") == group))
                .groupBy("job_id").agg(*[e.alias(k) for k, e in sums.items()]))

    surface = per_job("every_spec", "surface", rep_area=F.sum("spec_area"),
                      labor_hours=F.sum("tenths_all") / 10.0)
    repair = per_job("newest_spec", "repair", rep_area=F.sum("crack_newest"),
                     labor_hours=F.sum("tenths_active") / 10.0)
    for got, rollup in ((surface, rollups.surface_rollup(sf)), (repair, rollups.repair_rollup(sf))):
        want = rollup.select("job_id", "rep_area", "labor_hours")
        assert not compare_frames(got.toPandas(), want.toPandas())


def test_support_of_lost_jobs_is_listed_without_counts(spark):
    t = tables(spark, jobs=[job(1), job(2, project_stage_id=10)],
               work_orders=[dict(id=11, job_id=1, service_id=5), dict(id=21, job_id=2, service_id=5)],
               tasks=[dict(id=i, work_order_id=i, task_status_id=1, date=ts("2023-05-01")) for i in (11, 21)])
    printed = {r["job_id"]: (r["wo_count"], r["task_count"], r["services"], r["last_wo"])
               for r in rollups.support_rollup(t).collect()}
    assert printed == {1: (1, 1, "SUP", "05-01-2023"), 2: (None, None, "SUP", "05-01-2023")}
    fixed = rollups.support_rollup(t, ReportConfig(corrected=True)).collect()
    assert [r["job_id"] for r in fixed] == [1]
