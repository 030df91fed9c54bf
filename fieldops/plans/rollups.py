"""Per-job roll-ups of the work-order base, one per category group.

Each roll-up is a handful of aggregates keyed by job (main sums, service names,
id slots, the lead work order, truck deployments, task counts) joined on
job_id.  Every aggregate combines partially before its shuffle; the only
per-job collections are bounded (distinct service names, n id slots) except
the combined report's full id list, which is the printed value itself.

``corrected=False`` reproduces the printed arithmetic:
* surface (and the combined report's repair) rows repeat once per spec row,
  so sums count a work order once per spec row;
* task counts are per job and service, attached to every work order of that
  service and then summed;
* the greatest last date is taken over MM-dd-yyyy text;
* the repair report reads completed material from deleted rows only and its
  work-order count is the largest per-service count.
``corrected=True`` counts every work order and task once, reads the newest
live spec, compares real dates and takes the soonest next date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldops import config
from fieldops.config import ReportConfig
from fieldops.functions.columns import date_text, exact_sum, in_set, percent_text
from fieldops.operators.completion import completion_aggs, completion_year_expr
from fieldops.operators.dates import work_dates
from fieldops.operators.ranking import id_lists, names_in_priority_order, priority_key, smallest_ids
from fieldops.operators.scope import scoped_work_orders, staged_jobs
from fieldops.operators.specs import crack_joint_length
from fieldops.plans.base import work_order_measures
from fieldops.sources.tables import Tables

TBD_LABEL = f"{config.TBD} - {config.TBD}"


def _measures(t: Tables, cfg: ReportConfig, cats, measures: DataFrame | None) -> DataFrame:
    m = work_order_measures(t, cfg.as_of) if measures is None else measures
    m = m.where(in_set("category", cats))
    if cfg.categories is not None:
        m = m.where(in_set("category", cfg.categories))
    if cfg.services is not None:
        m = m.where(in_set("service_id", cfg.services))
    return m


def _fanned_slots(m: DataFrame, mult: Column, n: int) -> DataFrame:
    """First n ids of the job's base rows when each work order repeats ``mult`` times."""
    rows = m.select("job_id", "work_order_id",
                    F.explode(F.array_repeat(F.col("work_order_id"),
                                             F.least(mult, F.lit(n)).cast("int")))
                    .alias("slot_id"))
    return smallest_ids(rows.select("job_id", F.col("slot_id").alias("work_order_id")), n)


def _year(compare_text: bool) -> Column:
    return completion_aggs("text" if compare_text else "date")


def _service_partials(m: DataFrame, mult: Column, tcd: Column | None,
                      extra: dict[str, Column]) -> DataFrame:
    """First level of a roll-up: one row per (job, service) holding partial aggregates
    that combine exactly into per-job values (sums, counts, extremes, the first work
    order in priority order).  Its size is bounded by the service catalogue per job,
    so every per-job value of a roll-up needs one pass over the measures.
    """
    unfinished = ~in_set("work_order_status_id", config.FINISHED_STATUSES)
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.sum(mult).alias("rows"),
        F.sum(F.coalesce(F.col("active_tasks"), F.lit(0))).alias("tc"),
        F.sum("active_tasks").alias("tasks_once"),
        F.sum("deployments").alias("equipment"),
        F.count("next_date").alias("n_next"),
        F.count(F.when(unfinished, 1)).alias("n_unfinished"),
        F.count("last_date").alias("n_last"),
        F.max("last_date_text").alias("max_last_text"),
        F.max("last_date").alias("max_last"),
        F.min("next_date").alias("min_next"),
        F.max("next_date_text").alias("max_next_text"),
        F.min(priority_key()).alias("first_key"),
        F.max("abbreviation").alias("abbreviation"),
    ]
    if tcd is not None:
        aggs.append(F.min_by(F.struct(F.col("status_name"), tcd.alias("tcd"),
                                      F.col("last_date_text"), F.col("next_date_text")),
                             priority_key()).alias("lead"))
    aggs += [e.alias(k) for k, e in extra.items()]
    return m.groupBy("job_id", "service_id").agg(*aggs)


def _year_from_partials(compare_text: bool) -> Column:
    return completion_year_expr(F.sum("n_next"), F.sum("n_unfinished"), F.sum("n_last"),
                                F.max("max_last_text"), F.max("max_last"),
                                "text" if compare_text else "date")


def _names_from_partials() -> Column:
    """Distinct abbreviations in order of first appearance, joined by ', '; null if none."""
    entries = F.sort_array(F.collect_list(
        F.when(F.col("abbreviation").isNotNull(), F.struct("first_key", "abbreviation"))))
    names = F.array_distinct(F.transform(entries, lambda e: e["abbreviation"]))
    return F.when(F.size(names) > 0, F.array_join(names, ", "))


def _lead_columns(lead: Column) -> list[Column]:
    return [lead["status_name"].alias("lead_status"),
            F.coalesce(lead["tcd"], F.lit(TBD_LABEL)).alias("lead_tcd"),
            F.coalesce(lead["last_date_text"], F.lit(config.NO_LAST_DATE)).alias("lead_last"),
            F.coalesce(lead["next_date_text"], F.lit(config.NO_NEXT_DATE)).alias("lead_next")]


def surface_rollup(t: Tables, cfg: ReportConfig = ReportConfig(), id_style: str = "slots",
                   measures: DataFrame | None = None, with_sums: bool = False) -> DataFrame:
    """Per job, surface-treatment work (category 1).

    Columns: job_id, wo_count, services, status, tcd, completion_year, id_1..id_3
    (or id_list with ``id_style='list'``), ns_revenue, rep_area, act_qty,
    pct_complete, total_mat_cost, task_count, labor_hours, labor_cost,
    equipment, equip_cost, last_wo, next_wo; and with ``with_sums`` est_sum and act_sum,
    the two sides of pct_complete.
    """
    m = _measures(t, cfg, config.SURFACE, measures)
    fixed = cfg.corrected
    mult = F.lit(1) if fixed else F.greatest(F.col("n_specs_all"), F.lit(1))
    est = F.col("est_newest") if fixed else F.col("est_all")
    rep = F.col("sq_newest") if fixed else F.col("sq_all")
    parts = _service_partials(
        m, mult, F.col("tcd_newest_live") if fixed else F.col("tcd_newest_any"),
        {"rep_area": F.sum(rep),
         "act_qty": exact_sum(F.col("total_all") * mult),
         "act_sum": F.sum(F.col("act_live_all") * mult),
         "est_sum": F.sum(est * mult),
         "tenths": F.sum(F.col("tenths_all") * mult)})
    lead = F.min_by(F.col("lead"), F.col("first_key"))
    task_count = (F.coalesce(F.sum("tasks_once"), F.lit(0)) if fixed
                  else F.sum(F.col("tc") * F.col("rows")))
    main = parts.groupBy("job_id").agg(
        F.sum("n").alias("wo_count"), _names_from_partials().alias("services"),
        lead.alias("lead"), _year_from_partials(not fixed).alias("completion_year"),
        F.sum("rep_area").alias("rep_area"), exact_sum("act_qty").alias("act_qty"),
        F.sum("act_sum").alias("act_sum"), F.sum("est_sum").alias("est_sum"),
        task_count.cast("long").alias("task_count"),
        (F.sum("tenths") / 10.0).alias("labor_hours"),
        F.sum("equipment").alias("equipment"))
    if id_style == "list":
        ids = id_lists(m)
    elif fixed:
        ids = smallest_ids(m, 3)
    else:
        ids = _fanned_slots(m, mult, 3)
    id_cols = ["id_list"] if id_style == "list" else ["id_1", "id_2", "id_3"]
    out = main.select("*", *_lead_columns(F.col("lead"))).join(ids, "job_id", "left")
    return out.select(
        "job_id", "wo_count", "services", F.col("lead_status").alias("status"),
        F.col("lead_tcd").alias("tcd"), "completion_year", *id_cols,
        F.lit("").alias("ns_revenue"), "rep_area", "act_qty",
        percent_text("act_sum", "est_sum").alias("pct_complete"),
        F.lit("").alias("total_mat_cost"), "task_count",
        "labor_hours", F.lit("").alias("labor_cost"), "equipment",
        F.lit("").alias("equip_cost"), F.col("lead_last").alias("last_wo"),
        F.col("lead_next").alias("next_wo"), *(["est_sum", "act_sum"] if with_sums else []))


def support_rollup(t: Tables, cfg: ReportConfig = ReportConfig(),
                   measures: DataFrame | None = None) -> DataFrame:
    """Per job, support work (category 5): job_id, wo_count (work orders with an
    active task, null if none), services, completion_year, task_count,
    labor_hours, labor_cost, last_wo, next_wo.

    As printed, last and next dates are the text maxima of MM-dd-yyyy over all
    support work orders; corrected, the latest past and the soonest future date.

    As printed, live jobs in any stage are listed, but those in the lost stage or none have
    null counts and hours.  ``measures`` of a report leave such jobs out: no report has a row
    for them.
    """
    fixed = cfg.corrected
    any_stage = measures is None and not fixed
    if measures is None:
        measures = work_order_measures(t, cfg.as_of, with_material=False, any_stage=any_stage,
                                       exclude_test_users=fixed or cfg.exclude_test_users)
    m = _measures(t, cfg, config.SUPPORT, measures)
    has_active = F.coalesce(F.col("active_tasks"), F.lit(0)) > 0
    parts = _service_partials(m, F.lit(1), None,
                              {"n_active_wo": F.count(F.when(has_active, 1)),
                               "tenths": F.sum("tenths_all")})
    if fixed:
        last = F.coalesce(date_text(F.max("max_last")), F.lit(config.NO_LAST_DATE))
        nxt = F.coalesce(date_text(F.min("min_next")), F.lit(config.NO_NEXT_DATE))
        tc = F.when(F.sum("tasks_once") > 0, F.sum("tasks_once"))
    else:
        last = F.coalesce(F.max("max_last_text"), F.lit(config.NO_LAST_DATE))
        nxt = F.coalesce(F.max("max_next_text"), F.lit(config.NO_NEXT_DATE))
        tc = F.sum(F.when(F.col("tc") > 0, F.col("tc")) * F.col("rows"))
    n_active = F.sum("n_active_wo")
    out = parts.groupBy("job_id").agg(
        F.when(n_active > 0, n_active).alias("wo_count"),
        _names_from_partials().alias("services"),
        _year_from_partials(not fixed).alias("completion_year"),
        tc.cast("long").alias("task_count"),
        (F.sum("tenths") / 10.0).alias("labor_hours"),
        F.lit("").alias("labor_cost"), last.alias("last_wo"), nxt.alias("next_wo"))
    if not any_stage:
        return out
    counted = staged_jobs(t).withColumn("counted", F.lit(True))
    return out.join(counted, "job_id", "left").select(*[
        F.when(F.col("counted"), F.col(c)).alias(c)
        if c in ("wo_count", "task_count", "labor_hours") else c for c in out.columns])


def job_repair_area(t: Tables) -> DataFrame:
    """Crack feet per job over all live repair specs attached to its live work orders,
    whatever the work order's own service; 0 if none: job_id, crack_ft.

    Listed for every job with an in-scope repair work order.
    """
    repair_svc = (scoped_work_orders(t, config.REPAIR).select("job_id").distinct())
    cracks = crack_joint_length(t)
    from fieldops.operators.scope import services
    cracks = cracks.join(services(t).where(in_set("category", config.REPAIR))
                         .select("service_id"), "service_id", "left_semi")
    wo = scoped_work_orders(t, check_service=False).select("work_order_id", "job_id")
    per_job = (cracks.join(wo, "work_order_id", "inner").groupBy("job_id")
               .agg(F.sum("crack_ft").alias("crack_ft")))
    return (repair_svc.join(per_job, "job_id", "left")
            .select("job_id", F.coalesce(F.col("crack_ft"), F.lit(0.0)).alias("crack_ft")))


def repair_area_from_measures(m: DataFrame) -> DataFrame:
    """``job_repair_area`` from per-work-order measures that include live work orders of
    any service (``work_order_measures(..., any_service=True)``)."""
    jobs = m.where(in_set("category", config.REPAIR)).select("job_id").distinct()
    per_job = m.groupBy("job_id").agg(F.sum("crack_repair_specs").alias("crack_ft"))
    return (jobs.join(per_job, "job_id", "left")
            .select("job_id", F.coalesce(F.col("crack_ft"), F.lit(0.0)).alias("crack_ft")))


def repair_rollup(t: Tables, cfg: ReportConfig = ReportConfig(), style: str = "repair",
                  measures: DataFrame | None = None) -> DataFrame:
    """Per job, repair work (categories 2 and 3).

    ``style='repair'`` is the repair report's variant (newest live spec, active
    tasks, four id slots); ``style='combined'`` the combined report's (every spec
    row repeats the work order, one id list, job-level crack feet).  Columns:
    job_id, wo_count, services, tcd, completion_year, id_1..id_4 or id_list,
    ns_revenue, rep_area, ccj, act_qty, pct_complete, total_mat_cost,
    task_count, labor_hours, labor_cost, equipment, equip_cost, last_wo, next_wo.
    """
    if style not in ("repair", "combined"):
        raise ValueError("style must be 'repair' or 'combined'")
    m = _measures(t, cfg, config.REPAIR, measures)
    fixed = cfg.corrected
    combined = style == "combined" and not fixed
    mult = F.greatest(F.col("n_specs_all"), F.lit(1)) if combined else F.lit(1)
    is_ccj_service = F.col("service_id") == config.CCJ_SERVICE
    if combined:
        crack, ccj = F.col("crack_all"), F.col("ccj_all")
        act, est, total = F.col("act_live_active"), F.col("est_all"), F.col("total_active_set")
        tcd = F.col("tcd_newest_any")
    else:
        crack, ccj = F.col("crack_newest"), F.col("ccj_newest")
        act = F.col("act_live_active") if fixed else F.col("act_deleted_active")
        est, total = F.col("est_newest"), F.col("total_active")
        tcd = F.col("tcd_newest_live")
    parts = _service_partials(
        m, mult, tcd,
        {"crack_sum": F.sum(crack * mult),
         "ccj": F.sum(F.when(is_ccj_service, F.coalesce(ccj, F.lit(0.0)) * mult)),
         "act_qty": exact_sum(total * mult),
         "act_sum": F.sum(act * mult),
         "est_sum": F.sum(est * mult),
         "tenths": F.sum(F.col("tenths_active") * mult)})
    wo_count = (F.max("n") if style == "repair" and not fixed else F.sum("n"))
    task_count = (F.coalesce(F.sum("tasks_once"), F.lit(0)) if fixed
                  else F.sum(F.col("tc") * F.col("rows")))
    main = parts.groupBy("job_id").agg(
        wo_count.alias("wo_count"), _names_from_partials().alias("services"),
        F.min_by(F.col("lead"), F.col("first_key")).alias("lead"),
        _year_from_partials(not fixed).alias("completion_year"),
        F.sum("crack_sum").alias("crack_sum"), F.sum("ccj").alias("ccj"),
        exact_sum("act_qty").alias("act_qty"), F.sum("act_sum").alias("act_sum"),
        F.sum("est_sum").alias("est_sum"), task_count.cast("long").alias("task_count"),
        (F.sum("tenths") / 10.0).alias("labor_hours"),
        F.sum("equipment").alias("equipment"))
    ids = id_lists(m) if style == "combined" else smallest_ids(m.select("job_id", "work_order_id"), 4)
    out = main.select("*", *_lead_columns(F.col("lead"))).join(ids, "job_id", "left")
    if combined:
        all_wo = work_order_measures(t, cfg.as_of, any_service=True) if measures is None \
            else measures
        out = out.join(repair_area_from_measures(all_wo), "job_id", "left")
        rep_area = F.coalesce(F.col("crack_ft"), F.col("crack_sum"), F.lit(0.0))
    else:
        rep_area = F.col("crack_sum")
    id_cols = ["id_list"] if style == "combined" else ["id_1", "id_2", "id_3", "id_4"]
    return out.select(
        "job_id", "wo_count", "services", F.col("lead_tcd").alias("tcd"),
        "completion_year", *id_cols, F.lit("").alias("ns_revenue"),
        rep_area.alias("rep_area"), "ccj", "act_qty",
        percent_text("act_sum", "est_sum").alias("pct_complete"),
        F.lit("").alias("total_mat_cost"), "task_count",
        "labor_hours", F.lit("").alias("labor_cost"), "equipment",
        F.lit("").alias("equip_cost"), F.col("lead_last").alias("last_wo"),
        F.col("lead_next").alias("next_wo"))


def category_summary(t: Tables, categories=config.REPAIR,
                     cfg: ReportConfig = ReportConfig(),
                     measures: DataFrame | None = None) -> DataFrame:
    """Service names and completion year of a category group, shown beside another
    report: job_id, names, completion_year (dates compared as text unless corrected)."""
    if measures is None:
        rows = scoped_work_orders(t, categories).join(
            work_dates(t, cfg.as_of), "work_order_id", "left")
        names = names_in_priority_order(rows)
        year = rows.groupBy("job_id").agg(_year(not cfg.corrected).alias("completion_year"))
        return year.join(names, "job_id", "left").select("job_id", "names", "completion_year")
    m = measures.where(in_set("category", categories))
    parts = m.groupBy("job_id", "service_id").agg(
        F.count("next_date").alias("n_next"),
        F.count(F.when(~in_set("work_order_status_id", config.FINISHED_STATUSES), 1))
        .alias("n_unfinished"),
        F.count("last_date").alias("n_last"),
        F.max("last_date_text").alias("max_last_text"), F.max("last_date").alias("max_last"),
        F.min(priority_key()).alias("first_key"), F.max("abbreviation").alias("abbreviation"))
    return parts.groupBy("job_id").agg(
        _names_from_partials().alias("names"),
        _year_from_partials(not cfg.corrected).alias("completion_year"))
