"""Small hand-built source tables for tests.

Every table not given is empty.  Rows are dicts; missing columns are null.
All names, ids and documents here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from fieldops.sources.schemas import SCHEMAS, TABLE_NAMES
from fieldops.sources.tables import Tables


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


# A small service catalogue: category 1 surface, 2 and 3 repair, 4 subcontracted, 5 support.
SERVICES = [
    dict(id=9, abbreviation="SC", service_categories_id=1, material_id=500, order_by_category=1,
         order_by_service=2),
    dict(id=10, abbreviation="PM", service_categories_id=1, material_id=501, order_by_category=1,
         order_by_service=1),
    dict(id=7, abbreviation="CR", service_categories_id=2, material_id=502, order_by_category=2,
         order_by_service=1),
    dict(id=17, abbreviation="PA", service_categories_id=3, material_id=503, order_by_category=3,
         order_by_service=1),
    dict(id=3, abbreviation="SUB", service_categories_id=4, material_id=504, order_by_category=4,
         order_by_service=1),
    dict(id=5, abbreviation="SUP", service_categories_id=5, material_id=505, order_by_category=5,
         order_by_service=1),
]
STATUSES = [dict(id=i, name=n) for i, n in enumerate(
    ["Scheduled", "In Progress", "Complete", "Invoiced", "On Hold", "Cancelled", "Closed"], 1)]
STAGES = [dict(id=i, display_name=f"Stage {i}") for i in range(1, 13)]


def tables(spark, **rows) -> Tables:
    """Tables from lists of row dicts (services, statuses and stages default to the above)."""
    rows.setdefault("services", SERVICES)
    rows.setdefault("work_order_statuses", STATUSES)
    rows.setdefault("project_stages", STAGES)
    frames = {}
    for name in TABLE_NAMES:
        schema = SCHEMAS[name]
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows.get(name, [])]
        frames[name] = spark.createDataFrame(data, schema)
    return Tables.from_frames(spark, frames)


def job(id, **kw):
    base = dict(id=id, name=f"Job {id}", region_id=1, sub_region_id=1, location_id=1,
                estimator_id=1, manager_id=2, project_stage_id=6, project_status_id=3)
    base.update(kw)
    return base
