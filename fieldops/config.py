"""Report parameters and the business constants the reports depend on."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

# Service categories (services.service_categories_id).
SURFACE = frozenset({1})
REPAIR = frozenset({2, 3})
SUBCONTRACTED = frozenset({4})
SUPPORT = frozenset({5})

# Category groups used by the per-job summaries, in report order.
CATEGORY_GROUPS = {
    "surface": SURFACE,
    "repair": REPAIR,
    "support": SUPPORT,
    "subcontracted": SUBCONTRACTED,
}

# Job stage / status code that removes a job (the "lost" stage, the excluded status).
EXCLUDED_STAGE = 10
EXCLUDED_STATUS = 10
# Task status meaning "cancelled".
CANCELLED_TASK_STATUS = 8
# Work-order statuses meaning "finished".
FINISHED_STATUSES = (3, 4, 7)
# Lower-case substrings that disqualify a job name.
EXCLUDED_NAME_WORDS = ("warranty", "test")
# First name (lower-cased, trailing spaces removed) of crew test accounts.
TEST_USER_FIRST_NAME = "test"

# Region labels by jobs.region_id; any other value, or null, prints as "Null".
REGION_LABELS = {1: "HAU", 2: "HAA", 3: "Unknown", 4: "HAU - SE", 5: "HAU - TX"}
REGION_OTHER = "Null"

# Estimate formulas by services.id:
# square feet divided by the new rate if given, else the base rate;
RATE_STRICT_SERVICES = (9,)
# square feet divided by the first usable (non-null, non-zero) of new rate, base rate;
RATE_FALLBACK_SERVICES = (10, 12, 27, 28)
# the estimated box count.
BOX_COUNT_SERVICES = (7, 17, 26, 30)
# The only service whose specification reports concrete-joint (CCJ) length.
CCJ_SERVICE = 7

# Text printed for missing values.
TBD = "TBD"
NO_LAST_DATE = "None"
NO_NEXT_DATE = " "

DEFAULT_AS_OF = _dt.datetime(2025, 1, 1)


@dataclass(frozen=True)
class ReportConfig:
    """Parameters shared by every measure of one report run.

    ``as_of`` splits past from future task dates; it is fixed once per run so
    that all reports of a bundle agree.  ``corrected`` switches the one-line
    reports from the printed (as-written) arithmetic to the corrected one:
    each work order counted once, each task counted once, dates compared as
    dates, and no hours punched by crew test accounts (``exclude_test_users`` drops those
    from a printed report too).  ``categories`` and ``services`` optionally restrict the work
    orders a report reads (``None`` means all).
    """

    as_of: _dt.datetime = DEFAULT_AS_OF
    corrected: bool = False
    estimator_id: int | None = None
    categories: frozenset[int] | None = None
    services: frozenset[int] | None = None
    exclude_test_users: bool = False
