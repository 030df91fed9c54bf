"""Measures read from the JSON specification rows (work_order_services_json).

Each document is parsed once per row; areas are handled with Spark's array
functions inside the row, so per-document sums need no shuffle.  Invalid JSON
is read as a missing document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldops import config
from fieldops.functions.columns import parse_number, parse_number_or_zero, round_half_away
from fieldops.functions.json_docs import (AREA_KEYS, area_texts, area_value_text, area_variants,
                                          is_invalid_document, parse_document, variant_text)
from fieldops.operators.scope import scoped_work_orders, services
from fieldops.sources.tables import Tables


def live_specs(t: Tables) -> DataFrame:
    return t.work_order_services_json.where(F.col("deleted_at").isNull())


def _newest_key() -> Column:
    # Latest updated_at first (a null one last), then the greatest id.
    return F.struct(F.col("updated_at").isNotNull(), F.col("updated_at"), F.col("id"))


def newest_per_work_order(specs: DataFrame) -> DataFrame:
    """One spec row per work order: latest updated_at (null last), then greatest id.

    A max_by aggregate is combined partially on each partition before the
    shuffle, so a work order with very many versions is no hotter than others.
    """
    cols = specs.columns
    picked = (specs.groupBy("work_order_id")
              .agg(F.max_by(F.struct(*cols), _newest_key()).alias("s")))
    return picked.select(*[F.col("s")[c].alias(c) for c in cols])


def latest_spec(t: Tables) -> DataFrame:
    """The newest live specification row of each work order, all columns unchanged."""
    return newest_per_work_order(live_specs(t))


def spec_areas(t: Tables) -> DataFrame:
    """One row per area of every valid document (deleted rows included), values as text:
    spec_id, work_order_id, service_id, area_index, sq_ft_total, app_rate,
    new_app_rate, est_box_count, area_type, length."""
    s = t.work_order_services_json.select(
        F.col("id").alias("spec_id"), "work_order_id", "service_id",
        F.posexplode(area_texts("fields")).alias("area_index", "area_text"))
    names = {k: k if k == "area_type" else k.removeprefix("area_") for k in AREA_KEYS}
    return s.select("spec_id", "work_order_id", "service_id",
                    F.col("area_index").cast("long").alias("area_index"),
                    *[area_value_text("area_text", k).alias(v) for k, v in names.items()])


def _area_values(area: Column) -> Column:
    """One area (a VARIANT) to its values as text, each read once."""
    return F.struct(
        F.try_variant_get(area, "$.area_sq_ft_total", "string").alias("sq"),
        F.try_variant_get(area, "$.area_app_rate", "string").alias("rate"),
        variant_text(area, "$.area_new_app_rate").alias("new_rate"),
        F.try_variant_get(area, "$.area_est_box_count", "string").alias("box"),
        F.try_variant_get(area, "$.area_type", "string").alias("kind"),
        F.try_variant_get(area, "$.area_length", "string").alias("length"))


def _area_numbers(v: Column) -> Column:
    """Area texts to the numbers the measures use (junk is null, blank is 0)."""
    return F.struct(
        parse_number(v["sq"]).alias("sq"),
        parse_number(v["rate"]).alias("rate"),
        parse_number(v["new_rate"]).alias("new_rate"),
        (v["new_rate"].isNotNull() & (F.trim(v["new_rate"]) != "")).alias("new_given"),
        parse_number_or_zero(v["box"]).alias("box"),
        F.lower(F.rtrim(v["kind"])).alias("kind"),
        parse_number_or_zero(v["length"]).alias("length"))


def _area_estimate(n: Column, service_id: Column) -> Column:
    """Estimated material of one area for the spec's service (null if not estimable)."""
    s = F.coalesce(n["sq"], F.lit(0.0))
    new, base = n["new_rate"], n["rate"]
    strict_div = F.when(n["new_given"], new).otherwise(base)
    fallback_div = F.when(new.isNotNull() & (new != 0), new).when(
        base.isNotNull() & (base != 0), base)
    return (F.when(service_id.isin(*config.RATE_STRICT_SERVICES),
                   F.try_divide(s, F.nullif(strict_div, F.lit(0.0))))
            .when(service_id.isin(*config.RATE_FALLBACK_SERVICES), F.try_divide(s, fallback_div))
            .when(service_id.isin(*config.BOX_COUNT_SERVICES), n["box"]))


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + v)


def _spec_measures(specs: DataFrame) -> DataFrame:
    """Per spec row: n_areas, tcd and per-document sums of the area measures.

    est_sum/est_n: sum and count of non-null area estimates; crack/ccj: sums of
    area_length over area types 'crack' and 'ccj' (type compared ignoring case
    and trailing spaces); sq_sum/sq_n: sum and count of parseable square feet.

    The document is parsed once into a VARIANT, its areas read once into text
    and then into numbers, each step its own projection, so no expression is
    evaluated twice per row; everything stays inside the row (no shuffle).
    """
    cols = specs.columns
    docs = specs.select(*cols, parse_document("fields").alias("_doc"))
    texts = docs.select(
        *cols,
        tcd_from_document("_doc", "fields").alias("tcd"),
        F.transform(area_variants(F.col("_doc")), _area_values).alias("_texts"))
    nums = texts.select(*cols, "tcd", F.transform("_texts", _area_numbers).alias("_n"))
    a = F.col("_n")
    svc = F.col("service_id")
    est_kept = F.filter(F.transform(a, lambda x: _area_estimate(x, svc)),
                        lambda v: v.isNotNull())
    sq = F.filter(F.transform(a, lambda x: x["sq"]), lambda v: v.isNotNull())

    def typed_length(kind: str):
        return _sum(F.transform(a, lambda x: F.when(x["kind"] == kind, x["length"])
                                .otherwise(F.lit(0.0))))

    return nums.select(
        *cols, "tcd",
        F.coalesce(F.size(a), F.lit(-1)).alias("n_areas"),
        _sum(est_kept).alias("est_sum"),
        F.size(est_kept).alias("est_n"),
        typed_length("crack").alias("crack"),
        typed_length("ccj").alias("ccj"),
        _sum(sq).alias("sq_sum"),
        F.size(sq).alias("sq_n"))


def _estimates(specs: DataFrame, keys: list[str]) -> DataFrame:
    m = _spec_measures(specs).where(F.col("n_areas") > 0)
    return (m.groupBy(*keys)
            .agg(round_half_away(F.sum(F.when(F.col("est_n") > 0, F.col("est_sum"))), 0)
                 .alias("est_material")))


def estimated_material(t: Tables, work_orders: DataFrame | None = None) -> DataFrame:
    """Estimated material per (work order, spec service) over all live versions:
    work_order_id, service_id, est_material.

    With ``work_orders`` (a frame with work_order_id) only their specs are parsed."""
    specs = live_specs(t).select("work_order_id", "service_id", "fields")
    if work_orders is not None:
        specs = specs.join(work_orders.select("work_order_id"), "work_order_id", "left_semi")
    return _estimates(specs, ["work_order_id", "service_id"])


def estimated_material_newest(t: Tables) -> DataFrame:
    """Estimated material from each work order's newest live spec only."""
    return _estimates(latest_spec(t).select("work_order_id", "service_id", "fields"),
                      ["work_order_id", "service_id"])


def _scoped_specs(t: Tables, specs: DataFrame) -> DataFrame:
    """Specs whose own service exists and whose work order is live on a live job
    with a stage other than the lost one (the work order's service is not checked)."""
    wo = scoped_work_orders(t, check_service=False).select("work_order_id")
    return (specs.join(services(t).select("service_id"), "service_id", "left_semi")
            .join(wo, "work_order_id", "left_semi"))


def _crack_joint(specs: DataFrame, keys: list[str]) -> DataFrame:
    m = _spec_measures(specs).where(F.col("n_areas") > 0)
    return (m.groupBy(*keys)
            .agg(F.sum("crack").alias("crack_ft"), F.sum("ccj").alias("ccj_ft"))
            .withColumn("ccj_reported",
                        F.when(F.col("service_id") == config.CCJ_SERVICE, F.col("ccj_ft"))))


def crack_joint_length(t: Tables) -> DataFrame:
    """Crack and concrete-joint linear feet per (work order, spec service) from all
    live specs of in-scope work orders: work_order_id, service_id, crack_ft, ccj_ft,
    ccj_reported (ccj_ft for the CCJ service, else null)."""
    specs = _scoped_specs(t, live_specs(t).select("work_order_id", "service_id", "fields"))
    return _crack_joint(specs, ["work_order_id", "service_id"])


def crack_joint_length_newest(t: Tables) -> DataFrame:
    """Crack and joint feet from each work order's newest live spec only."""
    specs = _scoped_specs(t, latest_spec(t).select("work_order_id", "service_id", "fields"))
    return _crack_joint(specs, ["work_order_id", "service_id"])


def spec_row_measures(t: Tables, work_orders: DataFrame | None = None) -> DataFrame:
    """Per spec row (deleted included): spec_id, work_order_id, service_id, deleted,
    updated_at, n_areas, sq_ft (specified area), crack, ccj, est_sum, est_n, tcd.

    With ``work_orders`` (a frame with work_order_id) only their specs are read, and
    the others are dropped before any document is parsed."""
    s = t.work_order_services_json
    if work_orders is not None:
        s = s.join(work_orders.select("work_order_id"), "work_order_id", "left_semi")
    m = _spec_measures(s.select(F.col("id").alias("spec_id"), "work_order_id", "service_id",
                                "fields", "updated_at", "deleted_at"))
    return m.select("spec_id", "work_order_id", "service_id",
                    F.col("deleted_at").isNotNull().alias("deleted"), "updated_at",
                    "n_areas",
                    F.when(F.col("sq_n") > 0, F.col("sq_sum")).alias("sq_ft"),
                    "crack", "ccj", "est_sum", "est_n", "tcd")


def specified_area(t: Tables) -> DataFrame:
    """Total parseable square feet in each spec document (deleted rows included):
    spec_id, work_order_id, sq_ft (null when nothing parses)."""
    return spec_row_measures(t).select("spec_id", "work_order_id", "sq_ft")


def tcd_from_document(doc, fields) -> Column:
    """Target completion label 'season - year' of a parsed document, TBD for a missing part."""
    season = variant_text(doc, "$.serviceConditions.completion_season", fields)
    year = variant_text(doc, "$.serviceConditions.completion_year", fields)
    return F.concat(F.coalesce(season, F.lit(config.TBD)), F.lit(" - "),
                    F.coalesce(year, F.lit(config.TBD)))


def tcd_text(fields) -> Column:
    """Target completion label 'season - year' of document text, TBD for a missing part."""
    return tcd_from_document(parse_document(fields), fields)


def target_completion(t: Tables) -> DataFrame:
    """Target completion label of every spec row: spec_id, work_order_id, tcd."""
    return t.work_order_services_json.select(
        F.col("id").alias("spec_id"), "work_order_id", tcd_text("fields").alias("tcd"))


def scope_changes(t: Tables) -> DataFrame:
    """Each live specification version beside the one before it, to bill extra scope and see delays:
    work_order_id, spec_id, previous_spec_id, version (from 2), updated_at, and before and after
    of sq_ft, est_material (of that document alone) and tcd.

    Versions are in the order of updated_at, null first, then id, so the last one is the newest
    specification.  Versions that change nothing are listed too; rows without a work order are not.
    """
    m = spec_row_measures(t).where(~F.col("deleted") & F.col("work_order_id").isNotNull()).withColumn(
        "est_material", F.when((F.col("n_areas") > 0) & (F.col("est_n") > 0),
                               round_half_away("est_sum", 0)))
    order = Window.partitionBy("work_order_id").orderBy(F.asc_nulls_first("updated_at"), "spec_id")
    pairs = [c for name in ("sq_ft", "est_material", "tcd")
             for c in (F.lag(name).over(order).alias(f"{name}_before"), F.col(name).alias(f"{name}_after"))]
    return m.select("work_order_id", "spec_id", F.lag("spec_id").over(order).alias("previous_spec_id"),
                    F.row_number().over(order).cast("long").alias("version"), "updated_at",
                    *pairs).where("version > 1")


def spec_document_check(t: Tables) -> DataFrame:
    """Spec rows whose text is not one well-formed JSON value: id, work_order_id, fields."""
    return (t.work_order_services_json.where(is_invalid_document("fields"))
            .select("id", "work_order_id", "fields"))


def spec_fan_out(t: Tables) -> DataFrame:
    """Work orders with two or more spec rows: work_order_id, spec_rows,
    live_spec_rows, newest_updated_at, tied_newest."""
    live = F.col("deleted_at").isNull()
    per_stamp = (t.work_order_services_json
                 .groupBy("work_order_id", "updated_at")
                 .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(live, 1)).alias("n_live")))
    stamp = F.when((F.col("n_live") > 0) & F.col("updated_at").isNotNull(), F.col("updated_at"))
    per_wo = (per_stamp.groupBy("work_order_id")
              .agg(F.sum("n").alias("spec_rows"), F.sum("n_live").alias("live_spec_rows"),
                   F.max(stamp).alias("newest_updated_at"),
                   F.max_by("n_live", stamp).alias("n_newest")))
    known = t.work_orders.select(F.col("id").alias("work_order_id"))
    return (per_wo.where(F.col("spec_rows") >= 2)
            .join(known, "work_order_id", "left_semi")
            .select("work_order_id", "spec_rows", "live_spec_rows", "newest_updated_at",
                    F.coalesce(F.col("n_newest") >= 2, F.lit(False)).alias("tied_newest")))
