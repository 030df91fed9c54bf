"""Generated inputs checked against plain-Python versions of the same rules."""

import math
import re

from hypothesis import given, settings, HealthCheck
from hypothesis import strategies as st

from fieldops.functions import columns as C

NUMBER = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")


def parse_number_by_hand(s):
    if s is None:
        return None
    t = s.strip(" ")
    if t == "":
        return 0.0
    if NUMBER.fullmatch(t):
        v = float(t)
        return None if math.isinf(v) else v
    return None


number_like = st.text(alphabet="0123456789+-.eE ,$\n\tx", max_size=12)
plain = st.builds(lambda a, b, e: f"{a}.{b}e{e}", st.integers(-999, 999),
                  st.integers(0, 999), st.integers(-400, 400))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.one_of(number_like, plain, st.none()), min_size=50, max_size=200))
def test_parse_number_matches_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(C.parse_number("v")).collect()]
    for v, g in zip(values, got):
        want = parse_number_by_hand(v)
        assert (g is None and want is None) or (g is not None and want is not None
                                                and math.isclose(g, want, rel_tol=1e-15)), \
            (v, g, want)


def tenths_by_hand(m):
    # m/60 hours to one decimal, halves away from zero, in exact integer arithmetic.
    if m is None:
        return 0
    q, r = divmod(abs(m), 6)
    return (q + (1 if 2 * r >= 6 else 0)) * (1 if m >= 0 else -1)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.one_of(st.integers(-100000, 100000), st.none()), min_size=50, max_size=300))
def test_minutes_to_tenths_matches_rounding(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "m bigint")
    got = [r[0] for r in df.select(C.minutes_to_tenths("m")).collect()]
    assert got == [tenths_by_hand(v) for v in values]


# ---- specification documents ---------------------------------------------------------
# Documents, values and area shapes below are generated for the test, not real records.

import json

from fieldops.operators import specs

KEYS = ["area_sq_ft_total", "area_app_rate", "area_new_app_rate", "area_est_box_count",
        "area_type", "area_length"]
SERVICES = [9, 10, 12, 27, 28, 7, 17, 26, 30, 1, None]


def text_of(area, key):
    if not isinstance(area, dict):
        return None
    v = area.get(key)
    if v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return v if isinstance(v, str) else json.dumps(v)


def areas_of(doc):
    try:
        d = json.loads(doc)
    except (TypeError, ValueError):
        return None
    ad = d.get("areaDetails") if isinstance(d, dict) else None
    if isinstance(ad, list):
        return ad
    if isinstance(ad, dict):
        return list(ad.values())
    return None


def measures_by_hand(doc, service):
    areas = areas_of(doc)
    if areas is None:
        return (-1, None, None, None, None, None, None)
    est, crack, ccj, sq = [], 0.0, 0.0, []
    for a in areas:
        t = {k: text_of(a, k) for k in KEYS}
        s = parse_number_by_hand(t["area_sq_ft_total"])
        if s is not None:
            sq.append(s)
        s = s or 0.0
        new, base = parse_number_by_hand(t["area_new_app_rate"]), parse_number_by_hand(t["area_app_rate"])
        v = None
        if service == 9:
            given = t["area_new_app_rate"] is not None and t["area_new_app_rate"].strip(" ") != ""
            div = new if given else base
            v = s / div if div not in (None, 0) else None
        elif service in (10, 12, 27, 28):
            div = next((x for x in (new, base) if x not in (None, 0)), None)
            v = s / div if div is not None else None
        elif service in (7, 17, 26, 30):
            v = parse_number_by_hand(t["area_est_box_count"]) or 0.0
        if v is not None:
            est.append(v)
        kind = (t["area_type"] or "").rstrip(" ").lower() if t["area_type"] is not None else None
        length = parse_number_by_hand(t["area_length"]) or 0.0
        crack += length if kind == "crack" else 0.0
        ccj += length if kind == "ccj" else 0.0
    return (len(areas), sum(est), len(est), crack, ccj, sum(sq), len(sq))


value = st.one_of(
    st.sampled_from(["", " ", "12", " 40 ", "1,200", "n/a", "TBD", "0", "-3", "2.5", "1e2",
                     "x", "16", "32", "64", "12 ft"]),
    st.integers(-50, 5000), st.floats(-100, 100, allow_nan=False, allow_infinity=False),
    st.none(), st.booleans(), st.just({"x": 1}), st.just([1, 2]))
kind = st.sampled_from(["crack", "Crack ", " crack", "CCJ", "ccj  ", "seal", "patch", ""])
area = st.one_of(
    st.fixed_dictionaries({}, optional={**{k: value for k in KEYS[:4] + KEYS[5:]},
                                        "area_type": st.one_of(kind, value), "note": value}),
    st.integers(0, 9), st.text(max_size=3))
details = st.one_of(st.lists(area, max_size=5),
                    st.dictionaries(st.sampled_from(["b", "a", "c", "z1"]), area, max_size=4),
                    st.none(), st.just("text"))


@st.composite
def documents(draw):
    doc = {"areaDetails": draw(details)} if draw(st.integers(0, 5)) else {}
    if draw(st.booleans()):
        doc["serviceConditions"] = {"completion_season": draw(value)}
    text = json.dumps(doc)
    cut = draw(st.integers(0, 12))
    if cut == 1:
        text = text[: max(1, len(text) // 2)]  # made up for the test: a truncated document
    return text if cut != 2 else None


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.tuples(documents(), st.sampled_from(SERVICES)), min_size=30, max_size=120))
def test_spec_measures_match_rules(spark, rows):
    df = spark.createDataFrame([(i, d, s) for i, (d, s) in enumerate(rows)],
                               "id long, fields string, service_id long")
    got = {r["id"]: r for r in specs._spec_measures(df).collect()}
    for i, (doc, svc) in enumerate(rows):
        r = got[i]
        want = measures_by_hand(doc, svc)
        have = (r["n_areas"], r["est_sum"], r["est_n"], r["crack"], r["ccj"], r["sq_sum"], r["sq_n"])
        assert have[0] == want[0] and have[2] == want[2] and have[6] == want[6], (doc, svc, have, want)
        for h, w in zip(have[1:], want[1:]):
            assert (h is None and w is None) or math.isclose(h, w, rel_tol=1e-12, abs_tol=1e-9), \
                (doc, svc, have, want)


def label_by_hand(doc):
    try:
        d = json.loads(doc)
    except (TypeError, ValueError):
        d = None
    sc = d.get("serviceConditions") if isinstance(d, dict) else None

    def part(key):
        v = sc.get(key) if isinstance(sc, dict) else None
        if v is None or isinstance(v, (dict, list)):
            return "TBD"
        if isinstance(v, bool):
            return "true" if v else "false"
        return v if isinstance(v, str) else json.dumps(v)
    return f"{part('completion_season')} - {part('completion_year')}"


season = st.one_of(st.sampled_from(["Spring", " fall ", "SUMMER", "", "Winter  "]),
                   st.integers(0, 3000), st.none(), st.booleans(), st.just({"x": 1}),
                   st.just([2024]))
conditions = st.one_of(
    st.fixed_dictionaries({}, optional={"completion_season": season, "completion_year": season}),
    st.none(), st.just("soon"), st.just([]))


@st.composite
def condition_documents(draw):
    doc = {"serviceConditions": draw(conditions)} if draw(st.integers(0, 5)) else {"areaDetails": []}
    text = json.dumps(doc)
    cut = draw(st.integers(0, 10))
    if cut == 1:
        text = text[: max(1, len(text) - 3)]  # made up for the test: a truncated document
    return None if cut == 2 else text


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(condition_documents(), min_size=30, max_size=120))
def test_completion_labels_match_rules(spark, docs):
    df = spark.createDataFrame([(d,) for d in docs], "fields string")
    got = [r[0] for r in df.select(specs.tcd_text("fields")).collect()]
    assert got == [label_by_hand(d) for d in docs]


def area_rows_by_hand(spec_id, doc):
    try:
        d = json.loads(doc)
    except (TypeError, ValueError):
        return []
    ad = d.get("areaDetails") if isinstance(d, dict) else None
    areas = ad if isinstance(ad, list) else list(ad.values()) if isinstance(ad, dict) else []
    return [(spec_id, i, *[text_of(a, k) for k in KEYS]) for i, a in enumerate(areas)]


int_value = st.one_of(
    st.sampled_from(["", " 12 ", "1,200", "n/a", "Crack ", "ccj"]), st.integers(-50, 5000),
    st.none(), st.booleans(), st.just({"x": 1}), st.just([1]))
int_area = st.one_of(st.fixed_dictionaries({}, optional={k: int_value for k in KEYS}),
                     st.integers(0, 9), st.just("text"))
int_details = st.one_of(st.lists(int_area, max_size=4),
                        st.dictionaries(st.sampled_from(["z", "b", "a", "m2"]), int_area,
                                        max_size=4))


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(int_details, min_size=20, max_size=60))
def test_spec_areas_follow_document_order(spark, detail_list):
    from builders import tables
    docs = [json.dumps({"areaDetails": d}) for d in detail_list]
    t = tables(spark, work_order_services_json=[
        dict(id=i, work_order_id=100 + i, service_id=9, fields=doc) for i, doc in enumerate(docs)])
    got = sorted(tuple(r) for r in specs.spec_areas(t).select(
        "spec_id", "area_index", "sq_ft_total", "app_rate", "new_app_rate", "est_box_count",
        "area_type", "length").collect())
    want = sorted(row for i, doc in enumerate(docs) for row in area_rows_by_hand(i, doc))
    assert got == want
