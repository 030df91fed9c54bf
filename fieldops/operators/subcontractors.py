"""Subcontracted work: amounts held as text, totals and completion labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops import config
from fieldops.functions.columns import parse_number, parse_number_or_zero
from fieldops.sources.tables import Tables


def subcontractor_amounts(t: Tables) -> DataFrame:
    """Bid and revenue text of every subcontractor row parsed to numbers (junk is null):
    id, work_order_id, bid_value, revenue_value."""
    return t.work_order_subcontractors.select(
        "id", "work_order_id", parse_number("bid").alias("bid_value"),
        parse_number("revenue").alias("revenue_value"))


def subcontractor_totals(t: Tables) -> DataFrame:
    """Cost and revenue per work order over live rows, unparseable amounts as 0:
    work_order_id, sub_cost, sub_revenue."""
    return (t.work_order_subcontractors.where(F.col("deleted_at").isNull())
            .groupBy("work_order_id")
            .agg(F.sum(parse_number_or_zero("bid")).alias("sub_cost"),
                 F.sum(parse_number_or_zero("revenue")).alias("sub_revenue")))


def tcd_label(qtr, year):
    return F.concat(F.coalesce(F.col(qtr), F.lit(config.TBD)), F.lit(" - "),
                    F.coalesce(F.col(year), F.lit(config.TBD)))


def subcontractor_tcd(t: Tables) -> DataFrame:
    """Completion label 'quarter - year' from each work order's newest live row
    (greatest year, then quarter, as text with null lowest, then id):
    work_order_id, tcd."""
    s = t.work_order_subcontractors.where(F.col("deleted_at").isNull())
    key = F.struct(F.col("tcd_year").isNotNull(), F.col("tcd_year"),
                   F.col("tcd_qtr").isNotNull(), F.col("tcd_qtr"), F.col("id"))
    return (s.groupBy("work_order_id")
            .agg(F.max_by(F.struct("tcd_qtr", "tcd_year"), key).alias("p"))
            .select("work_order_id", tcd_label("p.tcd_qtr", "p.tcd_year").alias("tcd")))


def subcontractor_row_counts(t: Tables) -> DataFrame:
    """Subcontractor rows per work order, deleted included: work_order_id, n_sub."""
    return (t.work_order_subcontractors.groupBy("work_order_id")
            .agg(F.count(F.lit(1)).alias("n_sub")))


def subcontractor_stats(t: Tables, work_orders: DataFrame | None = None) -> DataFrame:
    """Everything the detail report reads from subcontractor rows, in one aggregation:
    work_order_id, sub_cost, sub_revenue (live rows, junk as 0), sub_tcd (newest live
    row's label, null without a live row) and n_sub (rows, deleted included).
    With ``work_orders`` (a frame with work_order_id) only their rows are read."""
    s = t.work_order_subcontractors
    if work_orders is not None:
        s = s.join(work_orders.select("work_order_id"), "work_order_id", "left_semi")
    live = F.col("deleted_at").isNull()
    key = F.struct(F.col("tcd_year").isNotNull(), F.col("tcd_year"),
                   F.col("tcd_qtr").isNotNull(), F.col("tcd_qtr"), F.col("id"))
    return (s.groupBy("work_order_id")
            .agg(F.sum(F.when(live, parse_number_or_zero("bid"))).alias("sub_cost"),
                 F.sum(F.when(live, parse_number_or_zero("revenue"))).alias("sub_revenue"),
                 F.max_by(F.struct("tcd_qtr", "tcd_year"), F.when(live, key)).alias("p"),
                 F.count(F.lit(1)).alias("n_sub"))
            .select("work_order_id", "sub_cost", "sub_revenue",
                    F.when(F.col("p").isNotNull(), tcd_label("p.tcd_qtr", "p.tcd_year"))
                    .alias("sub_tcd"), "n_sub"))
