"""Positions within a group without a per-group window, for a group holding most rows."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from fieldops.operators.ranking import positions_within


def test_positions_match_row_number_for_a_hot_key(spark):
    # Key 1 holds most rows; keys 2..40 hold a few each.  Order values repeat and include
    # nulls; the last order column (id) breaks every tie.
    rows = [(1, (i * 7919) % 97 if i % 13 else None, i) for i in range(6000)]
    rows += [(k, (k * i) % 5, 100000 + k * 100 + i) for k in range(2, 41) for i in range(k % 7 + 1)]
    df = spark.createDataFrame(rows, "job_id long, prio long, id long")
    order = [F.col("prio").asc_nulls_first(), F.col("id").asc()]
    prev = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = positions_within(df, "job_id", order, name="pos")
        spread = (df.orderBy(F.col("job_id"), *order)
                  .where(F.col("job_id") == 1).select(F.spark_partition_id()).distinct().count())
        assert spread > 1
        want = df.withColumn("pos", F.row_number().over(
            Window.partitionBy("job_id").orderBy(*order)).cast("long"))
        assert got.count() == df.count()
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", prev)
