"""Jobs over time, on rows made up for the tests with results worked out by hand."""

import datetime as dt

import pytest

from outcomelab.plans import pathways as P
from outcomelab.sources import schemas as S

MAY, JUNE = dt.date(2022, 5, 31), dt.date(2022, 6, 30)
UNKNOWN_PERSON = 9_999_999_999


def day(text: str | None) -> dt.date | None:
    return text and dt.date.fromisoformat(text)


def referral(number, referral_id, patient, request, discharge, first=None, month=JUNE, completed=True,
             recovered=False, caseness=True):
    return (number, referral_id, patient, month, day(discharge), day(request), day(first), completed,
            caseness, recovered, "Depression", 3)


@pytest.fixture
def run(spark, tmp_path):
    def write(job, referrals, index=(), employment=(), dates=()):
        tables = {S.REFERRALS: referrals, S.PATIENT_INDEX: index, S.EMPLOYMENT: employment,
                  S.EMPLOYMENT_DATES: dates}
        for name, rows in tables.items():
            spark.createDataFrame(list(rows), S.DECLARED[name]).write.parquet(f"{tmp_path}/{name}.parquet")
        rows = [tuple(r) for r in job(spark, str(tmp_path)).collect()]
        assert len(set(rows)) == len(rows)
        return set(rows)
    return write


def employed(number, patient, status):
    return (number, patient, status, None, None, None, None, None, None)


def test_employment_change(run):
    got = run(P.employment_change, [
        referral(1, 1, 1, "2021-01-10", "2021-06-10", recovered=True),
        referral(1, 1, 1, "2021-01-10", "2021-06-10", recovered=True),
        referral(9, 1, 1, "2021-01-10", "2021-06-10", month=MAY),  # an earlier return
        referral(2, 2, 1, None, "2021-02-01"),
        referral(3, 3, UNKNOWN_PERSON, "2021-01-10", "2021-06-10"),
        referral(4, 4, 2, "2021-02-01", "2021-04-01"),
        referral(5, 5, 2, "2021-02-01", "2022-01-01"),
        referral(6, 6, None, "2021-02-01", "2021-03-01"),
        referral(7, 7, 3, "2021-02-01", "2021-03-01")],
        employment=[employed(1, 1, "02"), employed(2, 1, "02"), employed(3, 1, "01"), employed(4, 1, "08"),
                    employed(5, 2, "01"), employed(6, 2, None), employed(7, UNKNOWN_PERSON, "01"),
                    employed(8, 3, "03")],
        dates=[(1, day("2021-01-10")), (2, day("2021-06-01")), (3, day("2021-06-01")), (4, None),
               (5, day("2021-01-01")), (6, day("2021-03-01")), (7, day("2021-01-01")), (8, day("2021-02-15"))])
    assert got == {("02", "01", 1, 1), (None, "02", 1, 0), (None, None, 2, 0), ("01", None, 1, 0),
                   (None, "03", 1, 0)}


def test_return_after_discharge(run):
    got = run(P.return_after_discharge, [
        referral(1, 10, 1, "2021-10-01", "2022-01-01", recovered=True),
        referral(2, 11, 1, "2022-01-11", None, completed=None),
        referral(3, 20, 2, "2022-01-01", "2022-06-20", recovered=True),  # not back by the last return
        # Its own request follows the discharge and is no return.
        referral(4, 30, 3, "2022-05-15", "2022-05-01", recovered=True),
        referral(5, 31, 3, "2022-05-31", None, completed=False),
        referral(6, 40, 4, None, "2022-06-01"),  # a request on the day of discharge doesn't count
        referral(7, 41, 4, "2022-06-01", None, completed=False),
        referral(8, 50, 5, None, "2022-06-01", recovered=None),
        referral(9, 51, 5, "2022-06-30", None, completed=False),
        referral(10, 60, UNKNOWN_PERSON, None, "2022-06-01"),
        referral(11, 61, UNKNOWN_PERSON, "2022-06-02", None)])
    assert sorted(got) == [(0, 29, 2, 1, 0.5), (1, 10, 3, 1, pytest.approx(2 / 3)), (1, 30, 1, 1, 0.0)]


def test_another_referral_on_the_own_request_day_is_a_return(run):
    got = run(P.return_after_discharge, [
        referral(1, 1, 1, "2022-05-11", "2022-05-01"), referral(2, 2, 1, "2022-05-11", None, completed=False)])
    assert got == {(0, 10, 1, 1, 0.0)}


INDEX = [(1, 1, "old", "5", 20, "2", "D"), (2, 1, "A", " 4", 40, "1", "A"), (3, UNKNOWN_PERSON, "B", None, None, "9", "Z")]


def test_waiting_list(run):
    got = run(P.waiting_list_by_month, [
        referral(1, 1, 1, "2022-05-01", None, first="2022-06-10"),
        referral(2, 2, 1, "2022-05-19", None),
        referral(3, 3, 1, "2022-05-18", None),
        referral(4, 4, 9, "2022-05-31", "2022-06-30"),
        referral(5, 5, 1, None, None),
        referral(6, 6, 1, "2022-06-15", None, first="2022-06-01"),
        referral(7, 7, 1, "2022-06-15", "2022-06-15"),
        referral(8, 8, 1, "2022-01-01", "2022-06-03", first="2022-06-03"),
        referral(9, 9, UNKNOWN_PERSON, "2022-06-30", None, month=MAY)], INDEX)
    assert got == {("A", MAY, 4, 0, 1), ("A", JUNE, 2, 2, 1), (None, MAY, 1, 0, 0), ("B", JUNE, 1, 0, 0)}


def test_waiting_list_counts_copies_once_and_people_without_an_id(run):
    copies = [referral(1, 1, 1, "2022-05-01", None)] * 3
    got = run(P.waiting_list_by_month, [
        *copies, referral(2, 1, 1, "2022-05-01", "2022-05-20", month=MAY),
        referral(3, 3, None, "2022-05-01", None), referral(4, None, None, "2022-06-01", None, first="2022-06-02"),
        referral(5, 5, 2, "2022-05-31", None, month=None)], [(1, 1, "A", "4", 40, "1", "A"), (2, 2, None, "4", 40, "1", "A")])
    assert got == {("A", MAY, 1, 0, 0), ("A", JUNE, 1, 0, 1), (None, MAY, 2, 0, 0), (None, JUNE, 2, 1, 1)}


def test_waiting_list_reads_each_table_once_for_its_totals(spark, sf0001):
    plan = P.waiting_list_by_month(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 2


def test_waiting_list_without_referrals(run):
    assert run(P.waiting_list_by_month, [], INDEX) == set()


def test_treatment_pathway(run):
    got = run(P.treatment_pathway_by_group, [
        referral(1, 1, 1, "2022-01-01", None, first="2022-02-12", recovered=True),
        referral(2, 2, 1, "2022-01-01", None, first="2022-02-13", recovered=True, caseness=None),
        referral(3, 3, 1, "2022-01-01", None, recovered=True, completed=None),
        referral(4, 4, 7, None, None, first="2022-02-13"),
        referral(5, 5, UNKNOWN_PERSON, None, None, completed=False)], INDEX)
    known, unknown = (3, 2, 1, 2, 1, 1), (2, 1, 0, 1, 1, 0)
    assert got == {("gender", "Male", *known), ("age", "30-50", *known), ("ethnicity", "White", *known),
                   ("deprivation", "4", *known), ("gender", "Not_known", *unknown), ("age", "Not_known", *unknown),
                   ("ethnicity", "Not_known", *unknown), ("deprivation", "Not_known", *unknown)}
