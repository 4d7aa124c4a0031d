"""Column expressions: R rounding, IEEE division, change, casts, text cleaning."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from fleetcost.functions.numeric import divide, percent_change, r_round, zero_if_missing
from fleetcost.functions.text import month_label, paste, recode, strip_whitespace, substring_between, to_integer


def one_column(spark, values, expr, dtype="double"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def same(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


def test_r_round_one_place_ties_go_to_even(spark):
    values = [0.15, 0.25, 0.35, 0.45, 0.55, 0.65, -0.15, 3.775, 1.235, 1.04, 0.04]
    expected = [0.1, 0.2, 0.3, 0.4, 0.6, 0.7, -0.1, 3.8, 1.2, 1.0, 0.0]
    assert one_column(spark, values, lambda c: r_round(c, 1)) == expected


def test_r_round_zero_and_two_places(spark):
    assert one_column(spark, [302.5, 303.5, 200.0, 513.3333, -2.5], lambda c: r_round(c, 0)) == \
        [302.0, 304.0, 200.0, 513.0, -2.0]
    assert one_column(spark, [32.4324324, 0.125, 1.005], lambda c: r_round(c, 2)) == [32.43, 0.12, 1.0]


def test_r_round_passes_special_values_through(spark):
    values = [None, float("nan"), float("inf"), float("-inf"), 1e300, -1e300]
    got = one_column(spark, values, lambda c: r_round(c, 1))
    assert all(same(a, b) for a, b in zip(got, values))


def test_divide_gives_ieee_results_on_zero(spark):
    df = spark.createDataFrame([(1.0, 0.0), (-1.0, 0.0), (0.0, 0.0), (None, 0.0), (float("nan"), 0.0),
                                (1.0, None), (3.0, 2.0)], "a double, b double")
    got = [r[0] for r in df.select(divide("a", "b")).collect()]
    expected = [float("inf"), float("-inf"), float("nan"), None, float("nan"), None, 1.5]
    assert all(same(a, b) for a, b in zip(got, expected))


def test_percent_change_bases(spark):
    df = spark.createDataFrame([(200.0, 100.0), (0.0, 1.0), (0.0, 0.0)], "cur double, prev double")
    current = [r[0] for r in df.select(zero_if_missing(percent_change("cur", "prev"))).collect()]
    previous = [r[0] for r in df.select(percent_change("cur", "prev", base="previous")).collect()]
    assert current == [50.0, float("-inf"), 0.0]
    assert previous[0] == 100.0 and previous[1] == -100.0 and math.isnan(previous[2])
    with pytest.raises(ValueError):
        percent_change("cur", "prev", base="other")


def test_to_integer_truncates_and_rejects_bad_text(spark):
    assert one_column(spark, ["03", "3.7", "x", None, "-2.9"], to_integer, "string") == [3, 3, None, None, -2]


def test_strip_whitespace_removes_ascii_whitespace_only(spark):
    # Made-up dirty names: tab, vertical tab, CR/LF, doubled spaces and a no-break space.
    values = [" Halden  Motor\t", "a\x0bb\r\nc\x0c", "Nord Car", None]
    assert one_column(spark, values, strip_whitespace, "string") == ["HaldenMotor", "abc", "Nord Car", None]


def test_recode_matches_exactly_before_stripping(spark):
    mapping = {"diesle": "Diesel", "Petol": "Petrol"}
    got = one_column(spark, ["diesle", "diesle ", "Petol", "petol", None],
                     lambda c: strip_whitespace(recode(c, mapping)), "string")
    assert got == ["Diesel", "diesle", "Petrol", "petol", None]


def test_paste_prints_null_as_na(spark):
    df = spark.createDataFrame([("Fiat", None), (None, "Astra")], "p string, m string")
    assert [r[0] for r in df.select(paste("p", "m")).collect()] == ["Fiat NA", "NA Astra"]


def test_month_label_and_substring(spark):
    df = spark.createDataFrame([("January   ", 2021), ("May       ", 2019)], "name string, year int")
    labels = [r[0] for r in df.select(month_label(F.col("name"), F.col("year"))).collect()]
    assert labels == ["Jan'21", "May'19"]
    assert [r[0] for r in df.select(substring_between("name", 2, 4)).collect()] == ["anu", "ay "]
