"""Robustness jobs against independent NumPy calculations on the same rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from outcomelab.config import StudyConfig
from outcomelab.operators.evaluation import area_under_curve
from outcomelab.operators.cohort import LABEL, PREDICTORS, TREATMENT_FACTORS
from outcomelab.operators.logit import ModelFitError
from outcomelab.plans import robustness as R
from outcomelab.plans.cohort import cohort_base
from outcomelab.plans.reports import dq_dashboard_providers

SEVEN = [p for p in PREDICTORS if p not in TREATMENT_FACTORS]


@pytest.fixture(scope="module")
def rows(spark, sf001):
    base = cohort_base(spark, sf001).where("indices_converted BETWEEN 1 AND 10")
    return base.select("LocalPatientID", "ReferralID", "ReportingPeriodEndDate", "referral_record", "index_record",
                       "employment_id", "EmployStatus", "OrgID_Provider", LABEL, *PREDICTORS).toPandas()


def scaled(train, other, names):
    x, z = train[names].to_numpy(float), other[names].to_numpy(float)
    low, span = x.min(0), np.where(np.ptp(x, axis=0) == 0, 1, np.ptp(x, axis=0))
    return (x - low) / span, (z - low) / span


def fit(x, y):
    b = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ b))
        information = (x * (p * (1 - p))[:, None]).T @ x
        b = b + np.linalg.solve(information, x.T @ (y - p))
    return b, np.linalg.inv(information), 1 / (1 + np.exp(-x @ b))


def test_cross_validation(spark, sf001, rows):
    got = {(r["variant"], r["fold"]): r for r in R.patient_cross_validation(spark, sf001).collect()}
    assert len(got) == 10
    for (variant, fold), r in got.items():
        names = list(PREDICTORS) if variant == "with_treatment" else SEVEN
        inside = rows["LocalPatientID"] % 5 == fold
        train, test = rows[~inside], rows[inside]
        x, z = scaled(train, test, names)
        b, _, _ = fit(x, train[LABEL].to_numpy(float))
        p, y = 1 / (1 + np.exp(-z @ b)), test[LABEL].to_numpy()
        assert (r["n_train"], r["n_test"], r["error"]) == (len(train), len(test), None)
        assert (r["tn"], r["fp"], r["fn"], r["tp"]) == tuple(
            int(((y == a) & ((p > 0.5) == c)).sum()) for a, c in ((0, 0), (0, 1), (1, 0), (1, 1)))
        difference = np.round(p[y == 1][:, None] - p[y == 0][None, :], 12)
        assert r["auc"] == pytest.approx(((difference > 0) + (difference == 0) / 2).mean(), abs=1e-9)


def test_cross_validation_names_why_a_fit_fails(spark, sf001):
    """Only one decile, so that the decile is constant and scales to zero."""
    got = R.patient_cross_validation(spark, sf001, StudyConfig(deciles=(1,))).collect()
    assert len(got) == 10
    assert all("constant predictor" in r["error"] and r["tp"] is None and r["auc"] is None for r in got)


def test_area_under_curve_by_hand(spark):
    scored = spark.createDataFrame(
        [("a", 1, 0.9, 1.0), ("a", 0, 0.5, 1.0), ("a", 1, 0.5, 1.0), ("a", 0, 0.1, 2.0), ("b", 1, 0.5, 3.0)],
        "g string, actual int, probability double, weight double")
    # Of the six pairs of group a, five are in order and one is equal.
    assert {r["g"]: r["auc"] for r in area_under_curve(scored, "g").collect()} == {
        "a": pytest.approx(5.5 / 6), "b": None}


def test_assumption_sensitivity(spark, sf001, rows):
    order = ["ReportingPeriodEndDate", "referral_record", "index_record", "employment_id"]
    parts = {
        "as_study": rows,
        "one_row_per_referral": rows.sort_values(order, na_position="first").groupby("ReferralID").tail(1),
        "known_employment": rows[~rows["EmployStatus"].fillna("ZZ").str.contains("ZZ")]}
    got = {(r["scenario"], r["predictor"]): r for r in R.assumption_sensitivity(spark, sf001).collect()}
    assert len(got) == 27
    for scenario, own in parts.items():
        x, _ = scaled(own, own, list(PREDICTORS))
        y = own[LABEL].to_numpy(float)
        b, covariance, p = fit(x, y)
        _, patient = np.unique(own["LocalPatientID"], return_inverse=True)
        scores = np.zeros((patient.max() + 1, 9))
        np.add.at(scores, patient, (y - p)[:, None] * x)
        robust = np.sqrt(np.diag(covariance @ (scores.T @ scores) @ covariance))
        for i, name in enumerate(PREDICTORS):
            r = got[scenario, name]
            assert r["n_obs"] == len(own)
            assert (r["coefficient"], r["std_error"], r["patient_std_error"]) == (
                pytest.approx(b[i], abs=1e-7), pytest.approx(np.sqrt(covariance[i, i]), abs=1e-7),
                pytest.approx(robust[i], abs=1e-7))


def test_expected_recovery(spark, sf001, rows):
    x, _ = scaled(rows, rows, SEVEN)
    _, _, p = fit(np.hstack([np.ones((len(x), 1)), x]), rows[LABEL].to_numpy(float))
    got = {r["OrgID_Provider"]: r for r in R.provider_expected_recovery(spark, sf001).collect()}
    assert set(got) == set(rows["OrgID_Provider"])
    for provider, r in got.items():
        own = (rows["OrgID_Provider"] == provider).to_numpy()
        recovered, expected = rows[LABEL][own].sum(), p[own].sum()
        assert (r["rows"], r["recovered"]) == (own.sum(), recovered)
        assert r["expected"] == pytest.approx(expected) and r["ratio"] == pytest.approx(recovered / expected)
        assert r["z"] == pytest.approx((recovered - expected) / np.sqrt((p * (1 - p))[own].sum()))
    assert sum(r["expected"] for r in got.values()) == pytest.approx(rows[LABEL].sum())


def test_confounder_ratios_by_hand(spark, sf001, monkeypatch):
    """Recovery follows the stratum alone: the crude ratio is far from 1, the adjusted one is not."""
    counts = {("x", 1, 1): 8, ("x", 1, 0): 2, ("x", 0, 1): 4, ("x", 0, 0): 1,
              (None, 1, 1): 1, (None, 1, 0): 4, (None, 0, 1): 2, (None, 0, 0): 8}
    made_up = [(stratum, present, recovered) for (stratum, present, recovered), n in counts.items() for _ in range(n)]
    table = spark.createDataFrame(made_up, "stratum string, present int, recovered int")
    base = table.select(*[F.col("stratum").alias(c) for c in R.CONFOUNDERS],
                        *[F.col("present").alias(c) for c in R.FACTORS], F.col("recovered").alias(LABEL))
    monkeypatch.setattr(R, "cohort_base", lambda *_: base)
    got = R.confounder_screen(spark, sf001).collect()
    assert len(got) == 48
    for r in got:
        assert (r["strata"], r["crude_odds_ratio"], r["adjusted_odds_ratio"]) == (
            2, pytest.approx(9 * 9 / (6 * 6)), pytest.approx(1.0))


def test_study_of_complete_providers(spark, sf001, monkeypatch):
    complete = {r["OrgID_Provider"] for r in dq_dashboard_providers(spark, sf001).collect()}
    base = cohort_base(spark, sf001, StudyConfig(providers=tuple(complete))).where(
        "indices_converted BETWEEN 1 AND 10").select("OrgID_Provider", LABEL, *PREDICTORS).toPandas()
    got = {(r["variant"], r["predictor"]): r for r in R.complete_provider_study(spark, sf001).collect()}
    assert len(got) == 16
    for variant, names in (("without_treatment", SEVEN), ("with_treatment", list(PREDICTORS))):
        x, _ = scaled(base, base, names)
        b, covariance, _ = fit(x, base[LABEL].to_numpy(float))
        for i, name in enumerate(names):
            r = got[variant, name]
            assert (r["n_obs"], r["providers"]) == (len(base), base["OrgID_Provider"].nunique())
            assert r["coefficient"] == pytest.approx(b[i], abs=1e-7)
            assert r["std_error"] == pytest.approx(np.sqrt(covariance[i, i]), abs=1e-7)

    monkeypatch.setattr(R, "dq_dashboard_providers", lambda *_: spark.createDataFrame([], "OrgID_Provider string"))
    with pytest.raises(ModelFitError, match="no provider"):
        R.complete_provider_study(spark, sf001)
