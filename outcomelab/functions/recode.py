"""Recodes of the source system's coded fields.

All are native Column expressions, so they stay inside whole-stage code generation.
Comparisons are exact: case and spaces matter unless a function says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ethnic category letters of each ethnic group; any other value is Not_known.
ETHNIC_GROUPS = {
    "White": ("A", "B", "C"),
    "Mixed": ("D", "E", "F", "G"),
    "Asian": ("H", "J", "K", "L"),
    "Black": ("M", "N", "P"),
    "Other": ("R", "S"),
}
NOT_KNOWN = "Not_known"

# Gender codes read as whole numbers.
GENDER_GROUPS = {1: "Male", 2: "Female"}

# Age bands: label and inclusive upper bound; below the first lower bound is "<18".
AGE_UNDER = "<18"
AGE_BANDS = (("18-30", 30), ("30-50", 50), ("50-70", 70))
AGE_OVER = "+70"

# Employment status and weekly-hours codes used by the cleaning rules.
STATUS_EMPLOYED = "01"
STATUS_UNEMPLOYED = "02"
STATUS_LONG_TERM_SICK = "04"
STATUS_RETIRED = "08"
STATUS_NOT_STATED = "ZZ"
HOURS_FULL_TIME = "01"
HOURS_PART_TIME_CODES = ("02", "03", "04")
HOURS_NOT_WORKING = "98"
HOURS_UNKNOWN = "99"
PART_TIME = "part_time"

_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def ethnicity_group(code: Column) -> Column:
    """Ethnic category letter -> White, Mixed, Asian, Black, Other or Not_known."""
    out = None
    for group, letters in ETHNIC_GROUPS.items():
        cond = code.isin(*letters)
        out = F.when(cond, F.lit(group)) if out is None else out.when(cond, F.lit(group))
    return out.otherwise(F.lit(NOT_KNOWN))


def gender_group(code: Column) -> Column:
    """Gender code read as a whole number: 1 Male, 2 Female, else Not_known (never raises)."""
    as_int = code.try_cast("int")
    out = None
    for value, label in GENDER_GROUPS.items():
        cond = as_int == F.lit(value)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(NOT_KNOWN))


def age_band(age: Column, gap_at_18: bool = False) -> Column:
    """Age -> <18, 18-30, 30-50, 50-70, +70 or Not_known (NULL).

    With ``gap_at_18`` the source's bands are kept as written: exactly 18 falls in no
    band and becomes Not_known.
    """
    out = F.when(age < 18, F.lit(AGE_UNDER))
    lower = 18
    for i, (label, upper) in enumerate(AGE_BANDS):
        low_ok = (age > lower) if (i == 0 and gap_at_18) else (age >= lower)
        out = out.when(low_ok & (age <= upper), F.lit(label))
        lower = upper + 1
    return out.when(age > AGE_BANDS[-1][1], F.lit(AGE_OVER)).otherwise(F.lit(NOT_KNOWN))


def clean_week_hours(hours: Column, status: Column) -> Column:
    """Weekly hours cleaned from the raw status; the first rule that holds wins.

    Employed -> 01; unemployed or retired -> 98; hours 02-04 -> part_time;
    missing hours -> 99; otherwise the hours code unchanged.
    """
    return (F.when(status == F.lit(STATUS_EMPLOYED), F.lit(HOURS_FULL_TIME))
            .when(status.isin(STATUS_UNEMPLOYED, STATUS_RETIRED), F.lit(HOURS_NOT_WORKING))
            .when(hours.isin(*HOURS_PART_TIME_CODES), F.lit(PART_TIME))
            .when(hours.isNull(), F.lit(HOURS_UNKNOWN))
            .otherwise(hours))


def status_no_nulls(status: Column) -> Column:
    """Missing status counts as employed; every 'ZZ' substring is replaced by '01'."""
    return F.replace(F.coalesce(status, F.lit(STATUS_EMPLOYED)),
                     F.lit(STATUS_NOT_STATED), F.lit(STATUS_EMPLOYED))


def decile_to_int(text: Column) -> Column:
    """Deprivation decile text -> int, leniently and without a range check.

    Surrounding spaces are ignored, decimal text is truncated toward zero and any other
    text gives NULL instead of an error.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_DECIMAL_TEXT),
                  trimmed.try_cast("double").try_cast("int"))


def days_between(start: Column, end: Column) -> Column:
    """Signed whole days from ``start`` to ``end``; NULL if either is NULL."""
    return F.datediff(end, start)
