"""Scalar Column helpers.

Each helper returns a built-in Spark expression, so it stays inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldops import config

# Plain decimal number: optional sign, digits with an optional point and
# digits (or a point and digits), optional exponent.  \z anchors at the very end
# (Java's $ would also accept a trailing line break).
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# Minute boundaries are counted from this fixed origin.
_MINUTE_ORIGIN = _dt.datetime(1900, 1, 1)


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c) -> Column:
    """Text to double: trimmed blank is 0, a plain decimal number is its value,
    anything else (junk, thousands separators, currency, overflow) is null."""
    s = F.trim(col(c))
    v = F.when(s == "", F.lit(0.0)).when(
        s.rlike(NUMBER_PATTERN), s.try_cast("double"))
    return F.when(F.isnan(v) | (F.abs(v) == float("inf")), F.lit(None).cast("double")).otherwise(v)


def parse_number_or_zero(c) -> Column:
    """``parse_number`` with null (including a null input) counted as 0."""
    return F.coalesce(parse_number(c), F.lit(0.0))


def exact_sum(c) -> Column:
    """Sum of a double column that does not depend on the order of rows.

    Whole ten-thousandths are added as integers.  What is left of a value is zero unless it has more
    places or is 10^9 or more; it is added as a double."""
    value = col(c)
    units = F.when(F.abs(value) < 1e9, F.rint(value * 10_000)).when(value.isNotNull(), 0.0).cast("long")
    return F.sum(units) / 10_000 + F.sum(value - units / 10_000)


def is_active_task(status) -> Column:
    """A task counts as active when its status is known and not cancelled."""
    s = col(status)
    return F.coalesce(s != config.CANCELLED_TASK_STATUS, F.lit(False))


def excluded_name(name, words: Iterable[str] = config.EXCLUDED_NAME_WORDS) -> Column:
    """True when the lower-cased name contains one of ``words``, or is null."""
    low = F.lower(col(name))
    hit = F.lit(False)
    for w in words:
        hit = hit | low.contains(w)
    return F.coalesce(hit, F.lit(True))


def region_label(region_id) -> Column:
    r = col(region_id)
    expr = None
    for k, label in config.REGION_LABELS.items():
        expr = (F.when(r == k, label) if expr is None else expr.when(r == k, label))
    return expr.otherwise(config.REGION_OTHER)


def display_name(first, last) -> Column:
    """first + ' ' + last with a missing part as empty text (an unknown user is one space)."""
    return F.concat(F.coalesce(col(first), F.lit("")), F.lit(" "),
                    F.coalesce(col(last), F.lit("")))


def is_test_user(first) -> Column:
    return F.coalesce(F.lower(F.rtrim(col(first))) == config.TEST_USER_FIRST_NAME, F.lit(False))


def minute_index(ts) -> Column:
    """Whole minutes since a fixed origin (the timestamp truncated to the minute)."""
    return F.timestamp_diff("MINUTE", F.lit(_MINUTE_ORIGIN).cast("timestamp_ntz"), col(ts))


def punch_minutes(t_in, t_out) -> Column:
    """Minute boundaries crossed from ``t_in`` to ``t_out``; null if either is missing.

    08:00:59 to 08:01:00 is 1; a punch that ends before it starts is negative.
    """
    return minute_index(t_out) - minute_index(t_in)


def minutes_to_tenths(minutes) -> Column:
    """Minutes as tenths of an hour, rounded half away from zero, in exact integers.

    m/60 hours is m/6 tenths; (|m| + 3) div 6 rounds that half away from zero.
    A missing value is 0.
    """
    m = col(minutes)
    t = F.signum(m).cast("long") * F.floor((F.abs(m) + 3) / 6).cast("long")
    return F.coalesce(t, F.lit(0).cast("long"))


def round_half_away(c, scale: int = 0) -> Column:
    """ROUND as printed by the reports: halves away from zero."""
    return F.round(col(c), scale)


def date_text(ts) -> Column:
    """MM-dd-yyyy text of a timestamp."""
    return F.date_format(col(ts), "MM-dd-yyyy")


def year_of_date_text(text) -> Column:
    """The year of MM-dd-yyyy text: its last four characters."""
    return F.substring(col(text), -4, 4)


def percent_text(actual, estimate) -> Column:
    """(actual / estimate) * 100 rounded to a whole number, plus '%'; '0%' unless both
    sides are known and the estimate is positive.  Not capped at 100."""
    a, e = col(actual), col(estimate)
    pct = F.round((a / e) * 100, 0).cast("long").cast("string")
    return F.when(a.isNotNull() & e.isNotNull() & (e > 0),
                  F.concat(pct, F.lit("%"))).otherwise(F.lit("0%"))


def in_set(c, values) -> Column:
    """Membership with null counted as not a member."""
    return F.coalesce(col(c).isin(list(values)), F.lit(False))


def nulls_first_key(*cols) -> Column:
    """A struct ordering key that sorts ascending with nulls first in every field."""
    parts = []
    for c in cols:
        c = col(c)
        parts += [c.isNotNull(), c]
    return F.struct(*parts)


def category_group(category) -> Column:
    """Group label of a service category: surface, repair, support, subcontracted."""
    c = col(category)
    expr = None
    for name, cats in config.CATEGORY_GROUPS.items():
        cond = c.isin(sorted(cats))
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr
