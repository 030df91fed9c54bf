"""Labor hours kept current while time punches arrive as a stream.

Punch rows are read with Structured Streaming from a folder that receives
Parquet files and summed per task in Spark's checkpointed state store.  Tasks
and work orders are joined when the table is read, so a punch may arrive before
its task, and hours follow a work order to another job.  There is no watermark:
a punch recorded weeks late is still added, and state is bounded by the number
of tasks, not by time.

Each micro-batch writes the new totals of the tasks it touched into
``<out>/updates/batch_id=<n>``, overwriting that partition if the batch is
replayed after a failure, so a restart neither loses nor double-counts rows.
Then it brings the table of hours by work order up to date for the work orders
of those tasks; only their buckets are rewritten.  ``refresh_labor_hours`` does
so for all work orders, which takes in tasks that became known after their
punches and work orders that moved to another job.  ``compact_labor_hours``
writes a snapshot of the task totals, so later runs skip every batch before it.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.functions.columns import minutes_to_tenths, punch_minutes
from fieldops.operators.scope import scoped_work_orders
from fieldops.sources.schemas import SCHEMAS
from fieldops.sources.tables import Tables
from fieldops.streaming.keyed_table import KeyedTable


def labor_scope(t: Tables) -> DataFrame:
    """Where a task's hours belong: task_id, work_order_id, job_id of in-scope work
    orders whose job has a listed stage."""
    scope = scoped_work_orders(t, require_known_stage=True).select("work_order_id", "job_id")
    return (t.tasks.select(F.col("id").alias("task_id"), "work_order_id")
            .join(scope, "work_order_id", "inner"))


def streaming_labor_totals(spark: SparkSession, punches_dir: str) -> DataFrame:
    """The streaming aggregate: task_id, tenths (running sum)."""
    punches = (spark.readStream.schema(SCHEMAS["timeclock"]).parquet(punches_dir)
               .where(F.col("deleted_at").isNull())
               .select("task_id", minutes_to_tenths(punch_minutes(F.col("in"), F.col("out")))
                       .alias("tenths")))
    return punches.groupBy("task_id").agg(F.sum("tenths").alias("tenths"))


def run_labor_hours_stream(tables: Callable[[], Tables], punches_dir: str, out_dir: str,
                           checkpoint_dir: str, available_now: bool = True,
                           processing_time: str | None = None):
    """Start (or resume from ``checkpoint_dir``) the labor-hours stream.

    ``tables`` is called in every batch and gives tasks, work orders and jobs as they are then.
    With ``available_now`` the query processes everything present and stops;
    otherwise it runs on ``processing_time`` triggers.  Returns the query.
    """
    spark = tables().spark
    updates = os.path.join(out_dir, "updates")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.select("task_id", "tenths", F.lit(batch_id).alias("batch_id"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(updates))
        t = tables()
        touched = spark.read.parquet(updates).where(F.col("batch_id") == batch_id).select("task_id")
        orders = (t.tasks.select(F.col("id").alias("task_id"), "work_order_id")
                  .join(touched, "task_id", "left_semi").select("work_order_id").distinct())
        _hours_table(spark, out_dir).merge(_summed_hours(t, out_dir, orders), keys=orders)

    writer = (streaming_labor_totals(spark, punches_dir).writeStream
              .outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(write_batch))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _last_snapshot(spark: SparkSession, out_dir: str) -> int | None:
    """The batch id of the newest committed snapshot, or None without one."""
    try:
        row = (spark.read.parquet(os.path.join(out_dir, "snapshot_commits"))
               .agg(F.max("upto")).first())
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return None if row is None else row[0]


def _latest_tenths(spark: SparkSession, out_dir: str) -> DataFrame:
    """task_id, tenths, batch_id: each task's newest total.

    Reads the newest committed snapshot and only the update batches after it
    (partition pruning on batch_id), so the cost does not grow with the stream's age.
    """
    upd = spark.read.parquet(os.path.join(out_dir, "updates"))
    snap = _last_snapshot(spark, out_dir)
    if snap is not None:
        base = (spark.read.parquet(os.path.join(out_dir, "snapshots", f"upto={snap}"))
                .withColumn("batch_id", F.lit(snap)))
        upd = upd.where(F.col("batch_id") > snap).unionByName(base)
    latest = upd.groupBy("task_id").agg(
        F.max_by(F.struct("tenths", "batch_id"), F.col("batch_id")).alias("v"))
    return latest.select("task_id", "v.tenths", "v.batch_id")


def _summed_hours(t: Tables, out_dir: str, work_orders: DataFrame | None = None) -> DataFrame:
    """Hours per work order (of ``work_orders`` only, if given), as its tasks and job stand now."""
    scope = labor_scope(t)
    if work_orders is not None:
        scope = scope.join(work_orders, "work_order_id", "left_semi")
    return (_latest_tenths(t.spark, out_dir).join(scope, "task_id")
            .groupBy("job_id", "work_order_id")
            .agg((F.sum("tenths") / 10.0).alias("labor_hours")))


def _hours_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    return KeyedTable(spark, os.path.join(out_dir, "by_work_order"), "work_order_id",
                      "job_id long, work_order_id long, labor_hours double")


def current_labor_hours(spark: SparkSession, out_dir: str) -> DataFrame:
    """The written table of hours: job_id, work_order_id, labor_hours."""
    return _hours_table(spark, out_dir).read()


def refresh_labor_hours(t: Tables, out_dir: str) -> DataFrame:
    """Bring the table of hours in line with tasks, work orders and jobs as they stand now;
    returns how many rows were changed: action, rows."""
    return _hours_table(t.spark, out_dir).merge(_summed_hours(t, out_dir))


def compact_labor_hours(spark: SparkSession, out_dir: str) -> int | None:
    """Write the current table as a snapshot up to the newest batch and commit it;
    returns that batch id (None before the first batch).  Safe to rerun: a snapshot
    folder is rewritten whole before its commit row is appended."""
    latest = _latest_tenths(spark, out_dir)
    upto = latest.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    (latest.select("task_id", "tenths").write.mode("overwrite")
     .parquet(os.path.join(out_dir, "snapshots", f"upto={upto}")))
    (spark.createDataFrame([(int(upto),)], "upto long")
     .write.mode("append").parquet(os.path.join(out_dir, "snapshot_commits")))
    return upto
