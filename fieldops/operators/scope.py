"""Which jobs and work orders the reports count.

A work order is *in scope* when it is live, its service exists, and its job is
live with a known stage other than the lost stage.  A job is *eligible* for a
report header when it is live, its status is known and not excluded, and its
name is present and free of the excluded words.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops import config
from fieldops.functions.columns import excluded_name, in_set
from fieldops.sources.tables import Tables


def staged_jobs(t: Tables, require_known_stage: bool = False) -> DataFrame:
    """Live jobs whose stage is set and not the lost stage: (job_id).

    With ``require_known_stage`` the stage must also have a ``project_stages`` row.
    """
    j = t.jobs.where(F.col("deleted_at").isNull()
                     & (F.col("project_stage_id") != config.EXCLUDED_STAGE))
    j = j.select(F.col("id").alias("job_id"), "project_stage_id")
    if require_known_stage:
        stages = t.project_stages.select(F.col("id").alias("project_stage_id"))
        j = j.join(stages, "project_stage_id", "left_semi")
    return j.select("job_id")


def jobs_with_stage(t: Tables) -> DataFrame:
    """The jobs of ``staged_jobs`` with their region and whether their stage is catalogued
    (labor counts only then): job_id, region_id, stage_known."""
    stages = t.project_stages.select(F.col("id").alias("project_stage_id"),
                                     F.lit(True).alias("listed"))
    return (t.jobs.where(F.col("deleted_at").isNull()
                         & (F.col("project_stage_id") != config.EXCLUDED_STAGE))
            .select(F.col("id").alias("job_id"), "region_id", "project_stage_id")
            .join(stages, "project_stage_id", "left")
            .select("job_id", "region_id",
                    F.coalesce("listed", F.lit(False)).alias("stage_known")))


def services(t: Tables) -> DataFrame:
    """The fixed service catalogue, renamed for joining on ``service_id``."""
    return t.services.select(
        F.col("id").alias("service_id"),
        F.col("service_categories_id").alias("category"),
        "abbreviation", "material_id", "order_by_category", "order_by_service")


def scoped_work_orders(t: Tables, categories: Iterable[int] | None = None,
                       require_known_stage: bool = False,
                       live_job_only: bool = True, stage_check: bool = True,
                       check_service: bool = True) -> DataFrame:
    """In-scope work orders with their service attributes.

    Columns: work_order_id, job_id, service_id, category, work_order_status_id,
    abbreviation, material_id, order_by_category, order_by_service.  With
    ``check_service=False`` the service need not be catalogued (its attributes
    are then null) and ``categories`` must be None.
    """
    wo = t.work_orders.where(F.col("deleted_at").isNull()).select(
        F.col("id").alias("work_order_id"), "job_id", "service_id", "work_order_status_id")
    svc = services(t)
    if categories is not None:
        svc = svc.where(in_set("category", categories))
    if check_service:
        wo = wo.join(svc, "service_id", "inner")
    elif categories is None:
        wo = wo.join(svc, "service_id", "left")
    else:
        raise ValueError("categories need a catalogued service")
    if stage_check:
        wo = wo.join(staged_jobs(t, require_known_stage), "job_id", "left_semi")
    elif live_job_only:
        live = t.jobs.where(F.col("deleted_at").isNull()).select(F.col("id").alias("job_id"))
        wo = wo.join(live, "job_id", "left_semi")
    return wo.select("work_order_id", "job_id", "service_id", "category",
                     "work_order_status_id", "abbreviation", "material_id",
                     "order_by_category", "order_by_service")


def catalogued_work_orders(t: Tables, categories: Iterable[int] | None = None) -> DataFrame:
    """Live work orders with a catalogued service, whatever their job.

    Per-job results reduce these first and then keep the jobs in scope (``of_staged_jobs``), so
    that the work orders of one very large job are never all sent to one task."""
    return scoped_work_orders(t, categories, stage_check=False, live_job_only=False)


def of_staged_jobs(t: Tables, per_job: DataFrame) -> DataFrame:
    """The rows of ``per_job`` whose job is live and has a stage other than the lost one."""
    return per_job.join(staged_jobs(t), "job_id", "left_semi")


def in_scope_work_orders(t: Tables) -> DataFrame:
    """Work orders that count in the reports: work_order_id, job_id, service_id, category."""
    return scoped_work_orders(t).select("work_order_id", "job_id", "service_id", "category")


def excluded_work_orders(t: Tables) -> DataFrame:
    """Why the reports leave work orders out, one row per work order and reason:
    work_order_id, job_id, reason.

    Of the work order: 'deleted', 'no_service' and 'no_job' (unset or unknown).  Of its job:
    'job_deleted', 'job_stage' and 'job_status' (unset or excluded), 'job_name' (missing or
    with an excluded word).  Work orders that a report can show have no row.
    """
    def reasons(**when):
        return F.array_compact(F.array(*[F.when(cond, name) for name, cond in when.items()]))

    def unset_or(code, excluded):
        return F.col(code).isNull() | (F.col(code) == excluded)

    jobs = t.jobs.select(F.col("id").alias("job_id"), reasons(
        job_deleted=F.col("deleted_at").isNotNull(),
        job_stage=unset_or("project_stage_id", config.EXCLUDED_STAGE),
        job_status=unset_or("project_status_id", config.EXCLUDED_STATUS),
        job_name=excluded_name("name")).alias("job_reasons"))
    known = services(t).select("service_id", F.lit(True).alias("service_known"))
    rows = t.work_orders.join(known, "service_id", "left").join(jobs, "job_id", "left")
    own = reasons(deleted=F.col("deleted_at").isNotNull(),
                  no_service=F.col("service_known").isNull(),
                  no_job=F.col("job_reasons").isNull())
    no_reasons = F.array().cast("array<string>")
    return rows.select(F.col("id").alias("work_order_id"), "job_id", F.explode(
        F.concat(own, F.coalesce("job_reasons", no_reasons))).alias("reason"))


def eligible_jobs(t: Tables, words: Iterable[str] = config.EXCLUDED_NAME_WORDS) -> DataFrame:
    """Jobs that may head a report row (all job columns, id renamed job_id)."""
    j = t.jobs.where(F.col("deleted_at").isNull()
                     & (F.col("project_status_id") != config.EXCLUDED_STATUS)
                     & ~excluded_name("name", tuple(words)))
    return j.withColumnRenamed("id", "job_id")


def jobs_with_field_work(t: Tables) -> DataFrame:
    """Eligible jobs with a live work order in the surface or repair categories (job_id)."""
    field_wo = (t.work_orders.where(F.col("deleted_at").isNull())
                .select("job_id", "service_id")
                .join(services(t).where(in_set("category", config.SURFACE | config.REPAIR)),
                      "service_id", "left_semi"))
    return eligible_jobs(t).select("job_id").join(field_wo, "job_id", "left_semi")
