"""Reports over three small source tables, against rows worked out by hand."""

import datetime as dt
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from outcomelab.config import StudyConfig
from outcomelab.operators.cohort import LABEL, PREDICTORS
from outcomelab.operators.segments import Segment, symptom_choice
from outcomelab.plans import cohort as PC
from outcomelab.plans import models as PM
from outcomelab.plans import reports as PP
from outcomelab.plans import study as ST
from outcomelab.sources import schemas as S

JUNE, JULY = dt.date(2021, 6, 30), dt.date(2021, 7, 31)
DISCHARGED, REFERRED = dt.date(2021, 6, 1), dt.date(2021, 1, 1)
ANXIETY = "Anxiety and stress related disorders (Total)"

# Made up for the tests. Referral 1 comes again in July, and that return was loaded twice;
# record 4 is not completed and so never in the cohort.
JULY_RETURN = (5, 1, 1, JULY, DISCHARGED, REFERRED, dt.date(2021, 1, 15), True, True, False,
               "Depression", 8)
REFERRALS = [
    (1, 1, 1, JUNE, DISCHARGED, REFERRED, dt.date(2021, 1, 15), True, True, True, "Depression", 8),
    (2, 2, 2, JUNE, DISCHARGED, REFERRED, dt.date(2021, 3, 2), True, True, False, ANXIETY, 3),
    (3, 3, 3, JUNE, DISCHARGED, None, dt.date(2021, 2, 1), True, True, True, "Depression", 6),
    (4, 4, 1, JUNE, DISCHARGED, REFERRED, None, False, True, True, "Depression", 1),
    JULY_RETURN, JULY_RETURN]
INDEX = [(11, 1, "ZP001", "3", 40, "1", "A"), (12, 2, "ZP001", "3", 18, "2", "H"),
         (13, 3, "ZP002", "10", 75, "X", None)]
EMPLOYMENT = [(21, 1, "01", "01", "N", "N", "N", "N", "N"), (22, 2, "02", None, "Y", "Y", "N", "N", "N"),
              (23, 3, "04", "02", "N", "N", "N", "N", "N"), (24, 3, None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("sources"))
    for name, rows in ((S.REFERRALS, REFERRALS), (S.PATIENT_INDEX, INDEX), (S.EMPLOYMENT, EMPLOYMENT)):
        spark.createDataFrame(rows, S.DECLARED[name]).write.parquet(f"{path}/{name}.parquet")
    return path


EXPECTED = {
    "recovery_by_demographic_group": (PP.recovery_by_demographic_group, [
        ("gender", "Male", 3, 1, 1 / 3), ("gender", "Female", 1, 0, 0.0), ("gender", "Not_known", 2, 2, 1.0),
        ("age", "30-50", 3, 1, 1 / 3), ("age", "18-30", 1, 0, 0.0), ("age", "+70", 2, 2, 1.0),
        ("ethnicity", "White", 3, 1, 1 / 3), ("ethnicity", "Asian", 1, 0, 0.0),
        ("ethnicity", "Not_known", 2, 2, 1.0),
        ("symptom", "Depression", 5, 3, 0.6), ("symptom", ANXIETY, 1, 0, 0.0)]),
    "employment_profile_by_decile": (PP.employment_profile_by_decile, [
        (3, "binary_full_time_employment_status", 4, 3, 0.75), (3, "binary_unemployment_status", 4, 1, 0.25),
        (3, "binary_benefits_status", 4, 1, 0.25), (3, "binary_job_seeker_allowance_status", 4, 1, 0.25),
        (3, "binary_selfemployment_status", 4, 0, 0.0), (3, "binary_sickpay_status", 4, 0, 0.0),
        (3, "binary_partime_status", 4, 0, 0.0),
        (10, "binary_full_time_employment_status", 2, 1, 0.5), (10, "binary_unemployment_status", 2, 0, 0.0),
        (10, "binary_benefits_status", 2, 0, 0.0), (10, "binary_job_seeker_allowance_status", 2, 0, 0.0),
        (10, "binary_selfemployment_status", 2, 0, 0.0), (10, "binary_sickpay_status", 2, 1, 0.5),
        (10, "binary_partime_status", 2, 1, 0.5)]),
    "waiting_days_distribution": (PP.waiting_days_distribution, [
        (2, 3, 1, 1 / 3), (8, 1, 0, 0.0), (None, 2, 2, 1.0)]),
    "recovery_by_wait_band": (PP.recovery_by_wait_band, [
        ("0-2", 3, 3, 1, 1 / 3), ("7-18", 3, 1, 0, 0.0), ("unknown", 10, 2, 2, 1.0)]),
    "recovery_by_referral_month": (PP.recovery_by_referral_month, [
        ("ZP001", REFERRED, 4, 1, 0.25), ("ZP002", None, 2, 2, 1.0)]),
    "provider_outcomes": (PP.provider_outcomes, [
        ("ZP001", 4, 1, 0.25, 3, 0.75, 14, 6.75), ("ZP002", 2, 2, 1.0, 0, 0.0, None, 6.0)]),
    "provider_completeness": (PP.provider_completeness, [("ZP001", 2, 2, 1.0)]),
    "duplicate_record_report": (PP.duplicate_record_report, [(1, 3, 2, 1, 2, JUNE, JULY)]),
    "join_fanout_report": (PP.join_fanout_report, [(3, 1, 1, 2, 2)]),
    "decile_distribution": (PP.decile_distribution, [(3, 4, 4 / 6, 4, 4), (10, 2, 2 / 6, 2, 2)]),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, folder, name):
    job, rows = EXPECTED[name]
    assert Counter(tuple(r) for r in job(spark, folder).collect()) == Counter(rows)


def test_duplicate_report_takes_odd_rows_as_they_are(spark, tmp_path):
    rows = [(number, referral, 1, month, *[None] * 8) for number, referral, month in [
        (1, 1, JUNE), (1, 1, JULY), (2, 1, JULY), (None, 2, None), (None, 2, None), (3, None, JULY), (4, None, None),
        (5, 5, JUNE)]]
    spark.createDataFrame(rows, S.REFERRAL_SCHEMA).write.parquet(f"{tmp_path}/{S.REFERRALS}.parquet")
    got = PP.duplicate_record_report(spark, str(tmp_path))
    assert {tuple(r) for r in got.collect()} == {
        (1, 3, 2, 1, 2, JUNE, JULY), (2, 2, 0, 2, 0, None, None), (None, 2, 2, 0, 1, JULY, JULY)}


def test_duplicate_report_does_not_multiply_its_rows(spark, folder):
    plan = PP.duplicate_record_report(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan


def test_analysis_columns(spark, folder):
    rows = {r["referral_record"]: tuple(r) for r in PC.analysis_columns(spark, folder).collect()}
    assert rows[2] == (2, 12, 22, "3", ANXIETY, False, "02", "Y", "Y", "N", "N", "N", None, 0, 3,
                       18, "2", "H")


@pytest.mark.parametrize("segment, records", [
    (Segment(), [1, 2, 3, 3, 5, 5]), (Segment(symptom="Anxiety and stress disorders"), [2]),
    (Segment(gender="Male"), [1, 5, 5]), (Segment(age="18-30"), [2]),
    (Segment(ethnicity="Not_known"), [3, 3]), (Segment(symptom="Depression", age="+70"), [3, 3])])
def test_segment_filter(spark, folder, segment, records):
    got = PP.segment_filter(spark, folder, segment).collect()
    assert sorted(r["referral_record"] for r in got) == records


def test_union_of_samples_below_quota_has_every_row(spark, folder):
    got = ST.union_samples(spark, folder).collect()
    assert sorted((r["indices_converted"], r["referral_record"]) for r in got) == [
        (3, 1), (3, 2), (3, 5), (3, 5), (10, 3), (10, 3)]


def test_study_of_the_complete_providers(spark, folder):
    cfg = PP.complete_providers(spark, folder)
    assert cfg.providers == ("ZP001",)
    assert {r["referral_record"] for r in PC.cohort_filter(spark, folder, cfg).collect()} == {1, 2, 5}


def gradient(rows, terms: dict[str, float]) -> np.ndarray:
    """Slope of the log-likelihood per row at the given coefficients; 0 at its maximum."""
    x = rows[list(PREDICTORS)].to_numpy(dtype=float)
    x = (x - x.min(0)) / np.maximum(x.max(0) - x.min(0), 1e-300)
    beta = np.array([terms[p] for p in PREDICTORS])
    if "intercept" in terms:
        x, beta = np.hstack([x, np.ones((len(x), 1))]), np.append(beta, terms["intercept"])
    return x.T @ (rows[LABEL].to_numpy() - 1 / (1 + np.exp(-x @ beta))) / len(x)


def test_model_with_intercept_is_at_the_maximum(spark, sf001):
    terms = {r["predictor"]: r["coefficient"] for r in PM.logit_with_intercept(spark, sf001).collect()}
    assert set(terms) == {"intercept", *PREDICTORS}
    rows = PM.model_rows(spark, sf001).select(LABEL, *PREDICTORS).toPandas()
    assert np.abs(gradient(rows, terms)).max() < 1e-8


def test_segment_models_are_at_their_maximum(spark, sf001):
    models = {}
    for r in PM.segment_recovery_models(spark, sf001).where("error IS NULL").collect():
        models.setdefault(r["symptom"], {})[r["predictor"]] = r["coefficient"]
    assert models
    rows = (PC.cohort_base(spark, sf001)
            .where(F.col("indices_converted").isin(*StudyConfig().deciles))
            .select(symptom_choice(F.col("PrimaryPresentingComplaint")).alias("symptom"), LABEL, *PREDICTORS)
            .toPandas())
    for symptom, terms in models.items():
        assert np.abs(gradient(rows[rows["symptom"] == symptom], terms)).max() < 1e-8
