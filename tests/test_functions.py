"""Truth tables for the recodes and indicator flags, including boundary cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from outcomelab.functions import flags as FL
from outcomelab.functions import recode as R


def _apply(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r["out"] for r in df.select(expr.alias("out")).collect()]


def test_recovery_flag(spark):
    assert _apply(spark, [(True,), (True,), (None,), (False,)], "f boolean",
                  FL.recovery(F.col("f"))) == [1, 1, 0, 0]


@pytest.mark.parametrize("status,hours,full,unemployed", [
    ("01", "01", 1, 0), ("02", "01", 1, 1), ("01", "98", 1, 1), ("02", "98", 0, 1),
    ("04", "98", 0, 1), ("02", "04", 0, 1), (None, None, 0, 0),
])
def test_employment_flags(spark, status, hours, full, unemployed):
    df = spark.createDataFrame([(status, hours)], "s string, h string")
    row = df.select(FL.full_time(F.col("s"), F.col("h")).alias("ft"),
                    FL.unemployed(F.col("s"), F.col("h")).alias("un")).first()
    assert (row["ft"], row["un"]) == (full, unemployed)


def test_sick_pay_benefits_job_seeker(spark):
    assert _apply(spark, [("Y", "04"), ("N", "04"), ("Y", "01"), ("N", "01"), (None, None)],
                  "ssp string, s string", FL.sick_pay(F.col("ssp"), F.col("s"))) == [1, 1, 1, 0, 0]
    assert _apply(spark, [("Y", "Y"), ("N", "Y"), ("Y", "N"), ("N", "N"), (None, None)],
                  "b string, uc string", FL.benefits(F.col("b"), F.col("uc"))) == [1, 1, 1, 0, 0]
    assert _apply(spark, [("Y",), ("N",), ("y",), (None,)], "j string",
                  FL.job_seeker(F.col("j"))) == [1, 0, 0, 0]


def test_part_time_and_self_employed(spark):
    assert _apply(spark, [("part_time",), ("01",), (None,)], "h string",
                  FL.part_time(F.col("h"))) == [1, 0, 0]
    assert _apply(spark, [("Y",), ("N",), ("0Z",), (None,)], "s string",
                  FL.self_employed(F.col("s"))) == [1, 0, 0, 0]


def test_sessions_and_wait(spark):
    assert _apply(spark, [(5,), (6,), (None,)], "c int", FL.six_sessions(F.col("c"))) == [0, 1, 0]
    assert _apply(spark, [(-3,), (0,), (42,), (43,), (None,)], "d int",
                  FL.six_week_wait(F.col("d"))) == [1, 1, 1, 0, 0]


def test_waiting_days(spark):
    d = dt.date
    rows = [(d(2021, 1, 10), d(2021, 1, 7)), (d(2021, 1, 1), d(2021, 2, 12)),
            (None, d(2021, 1, 1)), (d(2021, 1, 1), None), (d(1900, 1, 1), d(1900, 1, 2))]
    assert _apply(spark, rows, "a date, b date",
                  R.days_between(F.col("a"), F.col("b"))) == [-3, 42, None, None, 1]


def test_ethnicity_group(spark):
    letters = "ABCDEFGHJKLMNPRS"
    expected = ["White"] * 3 + ["Mixed"] * 4 + ["Asian"] * 4 + ["Black"] * 3 + ["Other"] * 2
    odd = ["Z", "99", "I", "a", " A", None]
    got = _apply(spark, [(c,) for c in list(letters) + odd], "e string",
                 R.ethnicity_group(F.col("e")))
    assert got == expected + ["Not_known"] * len(odd)


def test_gender_group_never_raises(spark):
    got = _apply(spark, [("1",), ("01",), ("2",), ("9",), ("X",), ("M",), ("3",), (None,)],
                 "g string", R.gender_group(F.col("g")))
    assert got == ["Male", "Male", "Female"] + ["Not_known"] * 5


def test_age_band(spark):
    ages = [-1, 17, 18, 19, 30, 31, 50, 51, 70, 71, 150, None]
    rows = [(a,) for a in ages]
    assert _apply(spark, rows, "a int", R.age_band(F.col("a"))) == [
        "<18", "<18", "18-30", "18-30", "18-30", "30-50", "30-50", "50-70", "50-70", "+70",
        "+70", "Not_known"]
    gap = _apply(spark, rows, "a int", R.age_band(F.col("a"), gap_at_18=True))
    assert gap[2] == "Not_known" and gap[3] == "18-30"


@pytest.mark.parametrize("hours,status,expected", [
    ("03", "01", "01"), ("01", "02", "98"), ("01", "08", "98"), ("03", None, "part_time"),
    ("03", "ZZ", "part_time"), (None, "04", "99"), ("98", None, "98"), ("97", "05", "97"),
    (None, None, "99"),
])
def test_clean_week_hours(spark, hours, status, expected):
    got = _apply(spark, [(hours, status)], "h string, s string",
                 R.clean_week_hours(F.col("h"), F.col("s")))
    assert got == [expected]


def test_status_no_nulls(spark):
    got = _apply(spark, [(None,), ("ZZ",), ("ZZZZ",), ("04",), ("zz",), (" 01",)], "s string",
                 R.status_no_nulls(F.col("s")))
    assert got == ["01", "01", "0101", "04", "zz", " 01"]


def test_decile_to_int(spark):
    vals = ["7", " 4", "11", "0", "3.0", "7.6", "3.7", "X", "x", "", None, "-2.5", "1e3"]
    got = _apply(spark, [(v,) for v in vals], "d string", R.decile_to_int(F.col("d")))
    assert got == [7, 4, 11, 0, 3, 7, 3, None, None, None, None, -2, None]
