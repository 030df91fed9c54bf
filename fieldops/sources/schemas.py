"""Declared schemas of the source tables.

Ids and codes are 64-bit integers, measures are doubles, amounts kept as the
source's text, and every timestamp is zone-less local time (TimestampNTZ).
"""

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()


def _schema(*cols):
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "jobs": _schema(
        ("id", _L), ("name", _S), ("customer_id", _L), ("end_customer_id", _L),
        ("region_id", _L), ("sub_region_id", _L), ("location_id", _L),
        ("estimator_id", _L), ("sales_support_id", _L), ("manager_id", _L),
        ("project_population_id", _L), ("category", _L), ("project_stage_id", _L),
        ("project_status_id", _L), ("created_at", _TS), ("deleted_at", _TS),
    ),
    "work_orders": _schema(
        ("id", _L), ("job_id", _L), ("service_id", _L), ("work_order_status_id", _L),
        ("created_at", _TS), ("updated_at", _TS), ("deleted_at", _TS),
    ),
    "services": _schema(
        ("id", _L), ("abbreviation", _S), ("service_categories_id", _L),
        ("material_id", _L), ("order_by_category", _L), ("order_by_service", _L),
    ),
    "work_order_statuses": _schema(("id", _L), ("name", _S)),
    "project_stages": _schema(("id", _L), ("display_name", _S)),
    "users": _schema(("id", _L), ("first_name", _S), ("last_name", _S)),
    "tasks": _schema(
        ("id", _L), ("work_order_id", _L), ("date", _TS), ("task_status_id", _L),
        ("material_complete", _TS),
    ),
    "timeclock": _schema(
        ("id", _L), ("task_id", _L), ("user_id", _L), ("in", _TS), ("out", _TS),
        ("created_at", _TS), ("deleted_at", _TS),
    ),
    "task_material": _schema(
        ("id", _L), ("task_id", _L), ("material_id", _L), ("fleet_id", _L),
        ("actual", _D), ("created_at", _TS), ("deleted_at", _TS),
    ),
    "task_locations": _schema(
        ("id", _L), ("task_id", _L), ("sq_ft", _D), ("pm_sq_ft", _D), ("gallons", _D),
        ("pm_gallons", _D), ("deleted_at", _TS),
    ),
    "work_order_services_json": _schema(
        ("id", _L), ("work_order_id", _L), ("service_id", _L), ("fields", _S),
        ("created_at", _TS), ("updated_at", _TS), ("deleted_at", _TS),
    ),
    "work_order_subcontractors": _schema(
        ("id", _L), ("work_order_id", _L), ("bid", _S), ("revenue", _S),
        ("tcd_qtr", _S), ("tcd_year", _S), ("created_at", _TS), ("deleted_at", _TS),
    ),
    "invoices": _schema(
        ("id", _L), ("work_order_id", _L), ("invoice_date", _TS), ("amount", _D),
        ("deleted_at", _TS),
    ),
    "labor_rates": _schema(
        ("id", _L), ("user_id", _L), ("valid_from", _TS), ("hourly_rate", _D),
    ),
    "material_prices": _schema(
        ("id", _L), ("material_id", _L), ("valid_from", _TS), ("unit_cost", _D),
    ),
    "trucks": _schema(("id", _L), ("day_rate", _D)),
}

TABLE_NAMES = tuple(SCHEMAS)

# Billing and rates come from the accounting system; the other tables are field operations.
ACCOUNTING_TABLES = ("invoices", "labor_rates", "material_prices", "trucks")
FIELD_TABLES = tuple(n for n in TABLE_NAMES if n not in ACCOUNTING_TABLES)
