"""Each data check passes on clean values and fails on dirty ones."""

from __future__ import annotations

import datetime as dt

from tidemark.operators import quality
from tidemark.operators.quality import Check, check_report


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_accepted_values(spark):
    values = ["campus", "building", "point"]
    assert quality.check_accepted_values(one_col(spark, ["campus", None], "t string"), "t", values).count() == 0
    assert quality.check_accepted_values(one_col(spark, ["Campus", ""], "t string"), "t", values).count() == 2


def test_columns_differ(spark):
    ok = spark.createDataFrame([("067", "097"), (None, None)], "a string, b string")
    bad = spark.createDataFrame([("067", "067")], "a string, b string")
    assert quality.check_columns_differ(ok, "a", "b").count() == 0
    assert quality.check_columns_differ(bad, "a", "b").count() == 1


def test_min_value(spark):
    assert quality.check_min_value(one_col(spark, [1, None], "r int"), "r", 1).count() == 0
    assert quality.check_min_value(one_col(spark, [0], "r int"), "r", 1).count() == 1


def test_date_between(spark):
    lo, hi = dt.date(2008, 1, 1), dt.date(2024, 12, 31)
    ok = one_col(spark, [lo, hi, None], "d date")
    bad = one_col(spark, [dt.date(2007, 12, 31), dt.date(2025, 1, 1)], "d date")
    assert quality.check_date_between(ok, "d", lo, hi).count() == 0
    assert quality.check_date_between(bad, "d", lo, hi).count() == 2


def test_single_value(spark):
    assert quality.check_single_value(one_col(spark, ["MWh", None], "u string"), ["u"]).count() == 0
    assert quality.check_single_value(one_col(spark, [], "u string"), ["u"]).count() == 0
    bad = quality.check_single_value(one_col(spark, ["MWh", "megawatthours"], "u string"), ["u"]).collect()
    assert [(r["column_name"], r["distinct_count"]) for r in bad] == [("u", 2)]


def test_not_null(spark):
    assert quality.check_not_null(one_col(spark, [""], "s string"), "s").count() == 0
    assert quality.check_not_null(one_col(spark, [None], "s string"), "s").count() == 1


def test_unique(spark):
    assert quality.check_unique(one_col(spark, ["a", "b", None, None], "id string"), "id").count() == 0
    bad = quality.check_unique(one_col(spark, ["a", "a"], "id string"), "id").collect()
    assert [(r["id"], r["occurrences"]) for r in bad] == [("a", 2)]


def test_report_in_one_pass_matches_single_checks(spark):
    df = spark.createDataFrame(
        [("a", dt.date(2007, 1, 1)), ("a", dt.date(2010, 1, 1)), ("b", dt.date(2010, 1, 1)), (None, None)],
        "id string, d date",
    )
    checks = [
        Check("unique", "fact", "id", "unique"),
        Check("date_between", "fact", "d", "date_between", (dt.date(2008, 1, 1), dt.date(2024, 12, 31))),
    ]
    got = {r["check_name"]: (r["failing_rows"], r["passed"]) for r in check_report(df, checks).collect()}
    assert got == {"unique": (1, False), "date_between": (1, False)}
    units = spark.createDataFrame([("x", 0), ("y", 2)], "u string, r int")
    got = {r["check_name"]: r["failing_rows"] for r in check_report(units, [
        Check("single_value", "m", "u", "single_value"), Check("min_value", "m", "r", "min_value", (1,)),
    ]).collect()}
    assert got == {"single_value": 1, "min_value": 1}
