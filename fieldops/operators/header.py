"""Report headers: job labels and user display names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.functions.columns import display_name, is_test_user, region_label
from fieldops.operators.scope import eligible_jobs
from fieldops.sources.tables import Tables

HEADER_COLUMNS = ["job_id", "region", "sub_region_id", "location_id", "job_name",
                  "stage_name", "estimator_name", "manager_name"]


def user_display_names(t: Tables) -> DataFrame:
    """Display name ('first last', a missing part empty) and test-account flag per user:
    id, display_name, is_test."""
    return t.users.select("id", display_name("first_name", "last_name").alias("display_name"),
                          is_test_user("first_name").alias("is_test"))


def project_header(t: Tables, jobs: DataFrame | None = None) -> DataFrame:
    """One labelled header row per eligible job (or per row of ``jobs``, which must
    carry the job columns with id as job_id)."""
    j = eligible_jobs(t) if jobs is None else jobs
    stages = t.project_stages.select(F.col("id").alias("project_stage_id"),
                                              F.col("display_name").alias("stage_name"))
    users = t.users.select("id", "first_name", "last_name")
    est = users.select(F.col("id").alias("estimator_id"),
                       F.col("first_name").alias("e_first"), F.col("last_name").alias("e_last"))
    mgr = users.select(F.col("id").alias("manager_id"),
                       F.col("first_name").alias("m_first"), F.col("last_name").alias("m_last"))
    return (j.join(stages, "project_stage_id", "left")
            .join(est, "estimator_id", "left")
            .join(mgr, "manager_id", "left")
            .select("job_id", region_label("region_id").alias("region"), "sub_region_id",
                    "location_id", F.col("name").alias("job_name"), "stage_name",
                    display_name("e_first", "e_last").alias("estimator_name"),
                    display_name("m_first", "m_last").alias("manager_name")))
