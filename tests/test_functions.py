"""Hand-computed cases for the scalar helpers and the JSON document readers."""

import json
import random

import pytest
from pyspark.sql import functions as F

from builders import ts
from fieldops.functions import columns as C
from fieldops.functions import json_docs as J
from fieldops.operators.specs import tcd_text


def one(spark, expr, value, type_="string"):
    df = spark.createDataFrame([(value,)], f"v {type_}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text, expected", [
    (" 4500 ", 4500.0), ("4500.25", 4500.25), ("", 0.0), ("   ", 0.0), (".5", 0.5),
    ("+1e3", 1000.0), ("-12", -12.0), ("TBD", None), ("$4,500", None), ("1,200", None),
    ("n/a", None), ("12 ft", None), ("NaN", None), ("inf", None), ("1e999", None),
    ("0x1p3", None), ("1d", None), (None, None)])
def test_parse_number(spark, text, expected):
    assert one(spark, C.parse_number, text) == expected


def test_parse_number_or_zero(spark):
    assert one(spark, C.parse_number_or_zero, "TBD") == 0.0
    assert one(spark, C.parse_number_or_zero, None) == 0.0


@pytest.mark.parametrize("start, end, minutes", [
    ("2024-03-01 08:00:59", "2024-03-01 08:01:00", 1),
    ("2024-03-01 08:00:00", "2024-03-01 08:00:59.999", 0),
    ("2024-03-01 08:00:00", "2024-03-01 16:30:00", 510),
    ("2024-03-01 09:00:30", "2024-03-01 08:59:10", -1),
    ("2024-12-31 23:59:59", "2025-01-01 00:00:00", 1)])
def test_punch_minutes_counts_boundaries(spark, start, end, minutes):
    df = spark.createDataFrame([(ts(start), ts(end))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(C.punch_minutes("a", "b").alias("m")).first()["m"] == minutes


@pytest.mark.parametrize("minutes, tenths", [
    (0, 0), (2, 0), (3, 1), (9, 2), (15, 3), (21, 4), (30, 5), (-3, -1), (-9, -2), (None, 0)])
def test_minutes_to_tenths_rounds_half_away(spark, minutes, tenths):
    # m/60 hours is m/6 tenths: 3 min is 0.05 h -> 0.1; 9 min is 0.15 h -> 0.2.
    assert one(spark, C.minutes_to_tenths, minutes, "bigint") == tenths


@pytest.mark.parametrize("act, est, text", [
    (30.0, 20.0, "150%"), (1.0, 3.0, "33%"), (1.0, 200.0, "1%"), (1.0, 400.0, "0%"),
    (-5.0, 10.0, "-50%"), (10.0, 0.0, "0%"), (10.0, -4.0, "0%"), (None, 10.0, "0%"),
    (10.0, None, "0%"), (2.0e6, 1.0, "200000000%")])
def test_percent_text(spark, act, est, text):
    df = spark.createDataFrame([(act, est)], "a double, e double")
    assert df.select(C.percent_text("a", "e").alias("p")).first()["p"] == text


@pytest.mark.parametrize("region, label", [
    (1, "HAU"), (2, "HAA"), (3, "Unknown"), (4, "HAU - SE"), (5, "HAU - TX"), (0, "Null"),
    (6, "Null"), (None, "Null")])
def test_region_label(spark, region, label):
    assert one(spark, C.region_label, region, "bigint") == label


def test_display_name_and_test_accounts(spark):
    df = spark.createDataFrame(
        [("Ana", "Ruiz"), (None, "Ruiz"), (None, None), ("TEST ", "Crew"), (" test", "x"),
         ("Testa", "y")], "f string, l string")
    got = df.select(C.display_name("f", "l").alias("d"), C.is_test_user("f").alias("t")).collect()
    assert [r["d"] for r in got] == ["Ana Ruiz", " Ruiz", " ", "TEST  Crew", " test x", "Testa y"]
    assert [r["t"] for r in got] == [False, False, False, True, False, False]


@pytest.mark.parametrize("name, excluded", [
    ("Main St Sealcoat", False), ("Latest Plaza", True), ("WARRANTY repair", True),
    ("Contest Rd", True), (None, True), ("  Ünïcode  ", False)])
def test_excluded_name(spark, name, excluded):
    assert one(spark, C.excluded_name, name) is excluded


def _areas(spark, doc):
    df = spark.createDataFrame([(doc,)], "f string")
    return df.select(J.area_texts("f").alias("a")).first()["a"]


def test_areas_from_array_object_and_bad_documents(spark):
    # Documents made up for the test, including a deliberately truncated one.
    arr = json.dumps({"areaDetails": [{"area_type": "crack"}, {"area_type": "ccj"}]})
    obj = '{"areaDetails": {"b": {"area_type": "seal"}, "a": {"area_type": "patch"}}}'
    assert [json.loads(x)["area_type"] for x in _areas(spark, arr)] == ["crack", "ccj"]
    # Object members are taken in document order.
    assert [json.loads(x)["area_type"] for x in _areas(spark, obj)] == ["seal", "patch"]
    assert _areas(spark, '{"areaDetails": []}') == []
    assert _areas(spark, '{"areaDetails": [{"area_type": "cr') is None
    assert _areas(spark, '{"serviceConditions": {}}') is None
    assert _areas(spark, None) is None


def test_variant_text_kinds(spark):
    doc = ('{"serviceConditions": {"completion_season": " fall ", "completion_year": 2024,'
           ' "x": {"y": 1}, "z": null, "w": [1]}}')
    df = spark.createDataFrame([(doc,), ("{bad",)], "f string")
    doc = J.parse_document("f")
    got = df.select(*[J.variant_text(doc, f"$.serviceConditions.{k}").alias(k)
                      for k in ("completion_season", "completion_year", "x", "z", "w", "q")]).collect()
    assert tuple(got[0]) == (" fall ", "2024", None, None, None, None)
    assert tuple(got[1]) == (None,) * 6


def test_invalid_document_flag(spark):
    # Made-up texts: valid JSON of several shapes, one broken array, and a null.
    df = spark.createDataFrame([("{}",), ('{"a": [1, 2}',), (None,), ("[]",), ("12",)], "f string")
    got = [r[0] for r in df.select(J.is_invalid_document("f")).collect()]
    assert got == [False, True, False, False, False]


def test_document_is_one_whole_value(spark):
    # Made-up texts, deliberately broken or odd.
    cases = {'{"a":1} garbage': True, '{"a":1}{"b":2}': True, '{"a":1}}': True, '{"a":1},"x"]': True,
             "1 2": True, "1,2": True, "": True, " ": True, '{"a":1,"a":2}': False, ' {"a":1} ': False,
             '"x"': False, "null": False}
    df = spark.createDataFrame(list(enumerate(cases)), "i int, f string")
    _load_tables(spark)
    got = [r[0] for r in df.orderBy("i").select(J.is_invalid_document("f")).collect()]
    assert dict(zip(cases, got)) == cases


def _load_tables(spark):
    """Loading tables lets the parser accept repeated keys."""
    from builders import tables
    return tables(spark)


def test_completion_year_keeps_its_digits(spark):
    from fieldops.operators.specs import tcd_text
    _load_tables(spark)
    docs = ['{"serviceConditions": {"completion_season": "Fall", "completion_year": %s}}' % y
            for y in ("2024", "2024.0", '"2024"', "null")]
    df = spark.createDataFrame(list(enumerate(docs)), "i int, f string")
    got = [r[0] for r in df.orderBy("i").select(tcd_text("f")).collect()]
    assert got == ["Fall - 2024", "Fall - 2024.0", "Fall - 2024", "Fall - TBD"]


def test_numbers_keep_their_spelling(spark):
    # Documents made up for the test.
    years = {"2.50": "2.50", "1e3": "1e3", "-0": "-0", "0": "0", "2024": "2024", '"2024 "': "2024 ", "null": "TBD",
             "2.5e-1": "2.5e-1", "[1]": "TBD", "12345678901234567890123": "12345678901234567890123"}
    doc = '{"note":"x \\" 5, [6:7]","serviceConditions":{"completion_year":%s},"areaDetails":[{"area_length":%s}]}'
    df = spark.createDataFrame([(doc % (y, y), y) for y in years], "fields string, y string")
    got = df.select("y", tcd_text("fields").alias("tcd"),
                    J.area_value_text(J.area_texts("fields")[0], "area_length").alias("v")).collect()
    assert {r["y"]: r["tcd"] for r in got} == {y: f"TBD - {v}" for y, v in years.items()}
    assert {r["y"]: r["v"] for r in got} == {y: None if v == "TBD" else v for y, v in years.items()}
    bad = ["{1:2}", '{"a":01}', '{"a":--5}', '{"a":1.2.3}', '{"a":-}', '{"a":1 2}']
    df = spark.createDataFrame([(b,) for b in bad], "fields string")
    assert df.where(J.is_invalid_document("fields")).count() == len(bad)
    assert df.where(F.try_parse_json(J.spelled_numbers("fields")).isNotNull()).count() == 0


def test_exact_sum_ignores_row_order(spark):
    values = [0.1, 0.2, 0.3, 1e8 + 0.7, -3.3, 1234.5678, 0.0001] * 50
    sums = set()
    for seed in range(4):
        random.Random(seed).shuffle(values)
        df = spark.createDataFrame([(v,) for v in values], "v double").repartition(seed + 1)
        sums.add(df.agg(C.exact_sum("v")).first()[0])
    assert len(sums) == 1 and sums.pop() == pytest.approx(sum(values), rel=1e-12)
    rest = spark.createDataFrame([(1, None), (2, float("inf")), (2, 1.0), (3, 1e300), (3, None)], "k int, v double")
    got = {r[0]: r[1] for r in rest.groupBy("k").agg(C.exact_sum("v")).collect()}
    assert got == {1: None, 2: float("inf"), 3: 1e300}
