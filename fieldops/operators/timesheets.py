"""Hours that crew members were really at work, from punches that may overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldops.sources.tables import Tables

_MICROS_PER_HOUR = 3_600_000_000


def _micros(ts: str) -> Column:
    """Microseconds of a zone-less timestamp since 1970, whatever the session's zone."""
    return (F.unix_date(F.to_date(ts)) * F.lit(24 * _MICROS_PER_HOUR) + F.hour(ts) * F.lit(_MICROS_PER_HOUR)
            + F.minute(ts).cast("long") * 60_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long"))


def crew_timesheets(t: Tables) -> DataFrame:
    """Hours per user and calendar day, to check payroll and job labor against.

    Columns: user_id, day, worked_hours (time covered by at least one punch), punched_hours (all
    punches added up), first_in, last_out and faulty (punches without an end or a start, or that end
    before they start).  A punch past midnight counts on both days.  Faulty punches add no hours; they
    count on the day they start, or else end, or on a null day.

    Punches are first reduced to one row per different stretch, and a day of one user is the most that
    is sorted together, so a shared account is spread over its days.
    """
    live = t.timeclock.where(F.col("deleted_at").isNull() & F.col("user_id").isNotNull()).select(
        "user_id", F.col("in").alias("began"), F.col("out").alias("ended"))
    whole = F.coalesce(F.col("began") <= F.col("ended"), F.lit(False))
    faulty = live.where(~whole).groupBy(
        "user_id", F.to_date(F.coalesce("began", "ended")).alias("day")).agg(F.count("*").alias("faulty"))

    days = F.sequence(F.to_date("began"), F.to_date("ended"), F.expr("interval 1 day"))
    pieces = live.where(whole).groupBy("user_id", "began", "ended").agg(F.count("*").alias("copies")).select(
        "user_id", "began", "ended", "copies", F.explode(days).alias("day")).select(
        "user_id", "day", "copies", F.greatest("began", F.col("day").cast("timestamp_ntz")).alias("start"),
        F.least("ended", F.date_add("day", 1).cast("timestamp_ntz")).alias("end")).where("start < end")
    earlier = Window.partitionBy("user_id", "day").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    timed = pieces.withColumns({"a": _micros("start"), "b": _micros("end")}).withColumn("reach", F.max("b").over(earlier))
    new = F.greatest(F.col("b") - F.greatest("a", F.coalesce("reach", "a")), F.lit(0))
    hours = timed.groupBy("user_id", "day").agg(
        (F.sum(new) / _MICROS_PER_HOUR).alias("worked_hours"),
        (F.sum((F.col("b") - F.col("a")) * F.col("copies")) / _MICROS_PER_HOUR).alias("punched_hours"),
        F.min("start").alias("first_in"), F.max("end").alias("last_out"))
    return hours.unionByName(faulty, allowMissingColumns=True).groupBy("user_id", "day").agg(
        F.coalesce(F.max("worked_hours"), F.lit(0.0)).alias("worked_hours"),
        F.coalesce(F.max("punched_hours"), F.lit(0.0)).alias("punched_hours"),
        F.max("first_in").alias("first_in"), F.max("last_out").alias("last_out"),
        F.coalesce(F.max("faulty"), F.lit(0)).alias("faulty"))
