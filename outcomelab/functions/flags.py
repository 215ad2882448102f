"""0/1 indicator columns.

Each flag is 1 when its rule is true and 0 when it is false *or NULL*, so the columns
are never NULL. ``rule.cast('int')`` would keep the NULLs, hence ``flag``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from outcomelab.functions import recode as R

YES = "Y"
SIX_SESSIONS = 6
SIX_WEEKS_DAYS = 42


def flag(rule: Column) -> Column:
    return F.when(rule, F.lit(1)).otherwise(F.lit(0))


def recovery(recovery_flag: Column) -> Column:
    return flag(recovery_flag)


def full_time(status: Column, hours: Column) -> Column:
    return flag((status == R.STATUS_EMPLOYED) | (hours == R.HOURS_FULL_TIME))


def unemployed(status: Column, hours: Column) -> Column:
    return flag((status == R.STATUS_UNEMPLOYED) | (hours == R.HOURS_NOT_WORKING))


def benefits(benefit_ind: Column, uc_ind: Column) -> Column:
    return flag((benefit_ind == YES) | (uc_ind == YES))


def job_seeker(jsa_ind: Column) -> Column:
    return flag(jsa_ind == YES)


def self_employed(self_employ_ind: Column) -> Column:
    return flag(self_employ_ind == YES)


def sick_pay(ssp_ind: Column, status: Column) -> Column:
    return flag((ssp_ind == YES) | (status == R.STATUS_LONG_TERM_SICK))


def part_time(hours: Column) -> Column:
    return flag(hours == R.PART_TIME)


def six_sessions(care_contacts: Column) -> Column:
    return flag(care_contacts >= SIX_SESSIONS)


def six_week_wait(days_passed: Column) -> Column:
    """Waited at most six weeks; a negative wait counts, an unknown wait does not."""
    return flag(days_passed <= SIX_WEEKS_DAYS)
