"""The labor-hours stream and the merged per-work-order measures table."""

import os

from builders import job, tables, ts
from fieldops.operators import labor
from fieldops.sources.schemas import SCHEMAS
from fieldops.streaming import measures_table
from fieldops.streaming.keyed_table import KeyedTable
from fieldops.streaming.labor_stream import (compact_labor_hours, current_labor_hours,
                                             refresh_labor_hours, run_labor_hours_stream)

WOS = [dict(id=11, job_id=1, service_id=9, work_order_status_id=2),
       dict(id=12, job_id=1, service_id=7, work_order_status_id=2)]
TASKS = [dict(id=101, work_order_id=11, task_status_id=1, date=ts("2023-05-01")),
         dict(id=102, work_order_id=12, task_status_id=8, date=ts("2023-05-02"))]


def punch(id, task, start, end, recorded, deleted=None):
    return {"id": id, "task_id": task, "user_id": 1, "in": ts(start), "out": ts(end),
            "created_at": ts(recorded), "deleted_at": deleted}


def write_punches(spark, rows, path):
    schema = SCHEMAS["timeclock"]
    spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows],
                          schema).write.mode("overwrite").parquet(path)


def test_stream_restarts_without_loss_or_double_count(spark, tmp_path):
    # Punches made up for the test.
    first = [punch(1, 101, "2023-05-01 08:00", "2023-05-01 12:00", "2023-05-01 12:00"),
             punch(2, 102, "2023-05-02 08:00", "2023-05-02 09:00", "2023-05-02 09:00")]
    # Recorded weeks after the work, plus an exact repeat and a deleted punch.
    late = [punch(3, 101, "2023-05-01 13:00", "2023-05-01 15:30", "2023-06-20 10:00"),
            punch(3, 101, "2023-05-01 13:00", "2023-05-01 15:30", "2023-06-20 10:00"),
            punch(4, 101, "2023-05-01 16:00", "2023-05-01 17:00", "2023-06-21 10:00",
                  deleted=ts("2023-06-22 00:00"))]
    t = tables(spark, jobs=[job(1)], work_orders=WOS, tasks=TASKS, timeclock=first + late)
    incoming, out, ckpt = (str(tmp_path / n) for n in ("incoming", "out", "ckpt"))
    write_punches(spark, first, os.path.join(incoming, "a"))
    run_labor_hours_stream(lambda: t, os.path.join(incoming, "*"), out, ckpt).awaitTermination()
    assert {r["work_order_id"]: r["labor_hours"]
            for r in current_labor_hours(spark, out).collect()} == {11: 4.0, 12: 1.0}
    # Compaction between runs changes nothing that readers see.
    assert compact_labor_hours(spark, out) is not None
    assert {r["work_order_id"]: r["labor_hours"]
            for r in current_labor_hours(spark, out).collect()} == {11: 4.0, 12: 1.0}
    # Restart: the late file arrives; the first file must not be counted again.
    write_punches(spark, late, os.path.join(incoming, "b"))
    run_labor_hours_stream(lambda: t, os.path.join(incoming, "*"), out, ckpt).awaitTermination()
    # A restart with nothing new changes nothing.
    run_labor_hours_stream(lambda: t, os.path.join(incoming, "*"), out, ckpt).awaitTermination()
    got = {r["work_order_id"]: r["labor_hours"] for r in current_labor_hours(spark, out).collect()}
    batch = {r["work_order_id"]: r["labor_hours"] for r in labor.labor_hours(t).collect()}
    assert got == batch == {11: 9.0, 12: 1.0}


def test_stream_follows_new_tasks_and_moved_work_orders(spark, tmp_path):
    # Punches made up for the test; the one for task 103 arrives before its task is known.
    rows = [punch(1, 101, "2023-05-01 08:00", "2023-05-01 10:00", "2023-05-01 12:00"),
            punch(2, 103, "2023-05-03 08:00", "2023-05-03 13:00", "2023-05-03 13:00")]
    incoming, out, ckpt = (str(tmp_path / n) for n in ("incoming", "out", "ckpt"))
    write_punches(spark, rows, os.path.join(incoming, "a"))
    before = tables(spark, jobs=[job(1), job(2)], work_orders=WOS, tasks=TASKS, timeclock=rows)
    after = tables(spark, jobs=[job(1), job(2)], work_orders=[dict(WOS[0], job_id=2), WOS[1]],
                   tasks=[*TASKS, dict(id=103, work_order_id=11, task_status_id=1)], timeclock=rows)
    run_labor_hours_stream(lambda: before, os.path.join(incoming, "*"), out, ckpt).awaitTermination()
    for t, want in ((before, [(1, 11, 2.0)]), (after, [(2, 11, 7.0)])):
        refresh_labor_hours(t, out)
        assert [tuple(r) for r in current_labor_hours(spark, out).collect()] == want
        assert sorted(tuple(r) for r in labor.labor_hours(t).select(
            "job_id", "work_order_id", "labor_hours").collect()) == want


def test_measures_table_merges_in_place(spark, tmp_path):
    path = str(tmp_path / "measures")
    t1 = tables(spark, jobs=[job(1)], work_orders=WOS, tasks=TASKS,
                timeclock=[punch(1, 101, "2023-05-01 08:00", "2023-05-01 12:00", "2023-05-01")])
    first = {r["action"]: r["rows"] for r in measures_table.merge_measures(t1, path).collect()}
    assert first == {"insert": 2}
    again = {r["action"]: r["rows"] for r in measures_table.merge_measures(t1, path).collect()}
    assert again == {"unchanged": 2}
    # Work order 12 is deleted, 13 is new and 11 gains a punch.
    wos = [WOS[0], dict(WOS[1], deleted_at=ts("2024-01-01")),
           dict(id=13, job_id=1, service_id=10, work_order_status_id=1)]
    t2 = tables(spark, jobs=[job(1)], work_orders=wos, tasks=TASKS,
                timeclock=[punch(1, 101, "2023-05-01 08:00", "2023-05-01 12:00", "2023-05-01"),
                           punch(2, 101, "2023-05-01 13:00", "2023-05-01 14:00", "2023-05-01")])
    changes = {r["action"]: r["rows"] for r in measures_table.merge_measures(t2, path).collect()}
    assert changes == {"update": 1, "insert": 1, "delete": 1}
    table = {r["work_order_id"]: r for r in measures_table.read_measures_table(spark, path).collect()}
    assert sorted(table) == [11, 13] and table[11]["labor_hours"] == 5.0
    # A run stopped before its version is whole leaves a folder that readers ignore.
    os.makedirs(os.path.join(path, "data", "99-stopped", "bucket=0"))
    assert measures_table.read_measures_table(spark, path).count() == 2
    again = {r["action"]: r["rows"] for r in measures_table.merge_measures(t2, path).collect()}
    assert again == {"unchanged": 2}


def test_keyed_table_rewrites_touched_buckets_only(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), "id", "id long, v string", buckets=8)

    def merge(rows, keys=None):
        asked = None if keys is None else spark.createDataFrame([(k,) for k in keys], "id long")
        out = table.merge(spark.createDataFrame(rows, "id long, v string"), asked)
        return {r["action"]: r["rows"] for r in out.collect()}

    def files():
        return {str(f.relative_to(tmp_path)) for f in (tmp_path / "t" / "data").rglob("*.parquet")}

    assert merge([]) == {} and table.read().collect() == []
    rows = {i: "a" for i in range(100)}
    assert merge([*rows.items()]) == {"insert": 100}
    first = files()
    assert len(first) == 8
    assert merge([*rows.items()]) == {"unchanged": 100} and files() == first
    rows[5] = None
    assert merge([*rows.items()])["update"] == 1
    assert len(files() - first) == 1
    # Only the named keys are compared: 7 is gone, 200 is new, all others stay.
    done = merge([(200, "b"), (5, None)], keys=[5, 7, 200, 999])
    assert (done["insert"], done["delete"]) == (1, 1) and "update" not in done
    del rows[7]
    assert dict(tuple(r) for r in table.read().collect()) == rows | {200: "b"}
    assert merge([]) == {"delete": 100} and table.read().collect() == []
