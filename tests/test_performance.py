"""Margins, monthly production and reasons for exclusion, on hand-computed rows."""

import os

from builders import job, tables, ts
from pyspark.sql import functions as F

from fieldops.operators import labor, material, scope
from fieldops.operators.header import project_header
from fieldops.plans import performance
from fieldops.sources.tables import load_tables


def test_rates_hold_from_their_date_until_the_next(spark):
    # Rates and punches made up for the test.
    punch = {"task_id": 101, "user_id": 1}
    t = tables(
        spark, jobs=[job(1)], tasks=[dict(id=101, work_order_id=11, task_status_id=1, date=ts("2023-05-01"))],
        work_orders=[dict(id=11, job_id=1, service_id=9), dict(id=12, job_id=1, service_id=7)],
        labor_rates=[dict(id=1, user_id=1, valid_from=ts("2023-05-01 12:00"), hourly_rate=30.0),
                     dict(id=2, user_id=1, valid_from=ts("2023-05-01 08:00"), hourly_rate=99.0),
                     dict(id=3, user_id=1, valid_from=ts("2023-05-01 08:00"), hourly_rate=20.0),
                     dict(id=4, user_id=1, valid_from=ts("2023-05-01 09:00"), hourly_rate=None)],
        timeclock=[{**punch, "id": 1, "in": ts("2023-05-01 07:59"), "out": ts("2023-05-01 08:59")},
                   {**punch, "id": 2, "in": ts("2023-05-01 11:00"), "out": ts("2023-05-01 12:00")},
                   {**punch, "id": 3, "in": ts("2023-05-01 12:00"), "out": ts("2023-05-01 13:00")},
                   {**punch, "id": 4, "in": None, "out": ts("2023-05-01 13:00")}],
        material_prices=[dict(id=1, material_id=500, valid_from=ts("2023-05-01"), unit_cost=2.0)],
        task_material=[dict(id=1, task_id=101, material_id=500, fleet_id=7, actual=10.0),
                       dict(id=2, task_id=101, material_id=500, fleet_id=7, actual=-4.0),
                       dict(id=3, task_id=101, material_id=501, fleet_id=8, actual=5.0)],
        trucks=[dict(id=7, day_rate=100.0)],
        invoices=[dict(id=1, work_order_id=11, invoice_date=ts("2024-02-01"), amount=500.0),
                  dict(id=2, work_order_id=11, invoice_date=ts("2025-02-01"), amount=9.0,
                       deleted_at=ts("2025-03-01"))])
    got = {r["category_group"]: r for r in performance.job_margin(t).collect()}
    assert set(got) == {"surface", "repair", "total"}
    r = got["surface"]
    assert (r["revenue"], r["invoice_year"]) == (500.0, 2024)
    assert (r["labor_cost"], r["material_cost"], r["equipment_cost"]) == (50.0, 12.0, 100.0)
    assert (r["gm"], r["unpriced"]) == (338.0, 3)  # a punch, a material and a truck lack a rate
    assert got["total"]["gm"] == 338.0
    assert (got["repair"]["revenue"], got["repair"]["gm_pct"], got["repair"]["unpriced"]) == (0.0, None, 0)


def test_production_adds_up_to_the_measures(spark, data_root):
    t = load_tables(spark, os.path.join(data_root, "odd"))
    got = performance.monthly_production(t).agg(
        *[F.sum(c) for c in ("labor_hours", "material", "sq_ft", "gallons")]).first()
    locations = material.adjusted_location_totals(t).agg(F.sum("adj_sq_ft"), F.sum("adj_gallons")).first()
    want = (labor.labor_hours(t).agg(F.sum("labor_hours")).first()[0],
            material.total_material(t).agg(F.sum("total_material")).first()[0], *locations)
    assert [round(v, 4) for v in got] == [round(v, 4) for v in want]


def test_work_orders_without_a_reason_are_the_reported_ones(spark, data_root):
    t = load_tables(spark, os.path.join(data_root, "odd"))
    left_out = {r[0] for r in scope.excluded_work_orders(t).select("work_order_id").collect()}
    every = {r[0] for r in t.work_orders.select("id").collect()}
    reported = scope.in_scope_work_orders(t).join(project_header(t), "job_id", "left_semi")
    assert every - left_out == {r[0] for r in reported.select("work_order_id").collect()}


def test_timesheets_merge_overlaps_and_cut_at_midnight(spark):
    from fieldops.operators.timesheets import crew_timesheets

    # Punches made up for the test: two overlap, one is repeated and passes midnight, two are faulty.
    times = [("2024-03-01 08:00:00", "2024-03-01 12:00:00"), ("2024-03-01 11:00:00", "2024-03-01 13:30:00"),
             ("2024-03-01 23:00:00", "2024-03-02 01:00:00"), ("2024-03-01 23:00:00", "2024-03-02 01:00:00"),
             ("2024-03-02 09:00:00", "2024-03-02 08:00:00"), (None, None)]
    rows = [{"id": i, "user_id": 7, "in": a and ts(a), "out": b and ts(b)} for i, (a, b) in enumerate(times)]
    rows.append({"id": 99, "user_id": None, "in": ts(times[0][0]), "out": ts(times[0][1])})
    got = {str(r.day): (r.worked_hours, r.punched_hours, str(r.first_in), str(r.last_out), r.faulty)
           for r in crew_timesheets(tables(spark, timeclock=rows)).collect()}
    assert got == {"2024-03-01": (6.5, 8.5, "2024-03-01 08:00:00", "2024-03-02 00:00:00", 0),
                   "2024-03-02": (1.0, 2.0, "2024-03-02 00:00:00", "2024-03-02 01:00:00", 1),
                   "None": (0.0, 0.0, "None", "None", 1)}
