"""Logistic regression: closed forms, an independent NumPy fit, degenerate inputs."""

import math

import numpy as np
import pytest

from outcomelab.config import StudyConfig
from outcomelab.operators import logit as L
from outcomelab.plans import models as M


def _design(spark, rows, feats=("x",)):
    schema = ", ".join(f"{f} double" for f in feats) + ", y int"
    return L.design_table(spark.createDataFrame(rows, schema), [], list(feats), "y")


def test_closed_form_single_predictor(spark):
    # Four rows with x = 1, three with y = 1, no intercept: beta = ln 3, SE = sqrt(4/3).
    fit = L.fit_logit(_design(spark, [(1.0, 1), (1.0, 1), (1.0, 1), (1.0, 0)]), [], ["x"], "y",
                      groups=[()])[()]
    assert fit.ok
    assert fit.coefficients[0] == pytest.approx(math.log(3), abs=1e-10)
    assert fit.std_errors[0] == pytest.approx(math.sqrt(4 / 3), abs=1e-9)


@pytest.mark.parametrize("rows,cause", [
    ([(1.0, 1), (0.5, 1)], "single label class"),
    ([(0.0, 1), (0.0, 0)], "constant predictor"),
    ([(1.0, 1), (2.0, 1), (-1.0, 0), (-2.0, 0)], "no convergence"),
])
def test_degenerate_inputs_name_the_cause(spark, rows, cause):
    fit = L.fit_logit(_design(spark, rows), [], ["x"], "y", groups=[()])[()]
    assert not fit.ok and cause in fit.error
    with pytest.raises(L.ModelFitError, match=cause):
        fit.raise_if_failed()


def test_collinear_and_empty(spark):
    rows = [(1.0, 2.0, 1), (0.0, 0.0, 0), (1.0, 2.0, 0), (0.5, 1.0, 1)]
    fit = L.fit_logit(_design(spark, rows, ("a", "b")), [], ["a", "b"], "y", groups=[()])[()]
    assert "collinear" in fit.error
    empty = _design(spark, [], ("x",))
    assert "empty input" in L.fit_logit(empty, [], ["x"], "y", groups=[()])[()].error


def _numpy_newton(x, y):
    b = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ b))
        h = (x * (p * (1 - p))[:, None]).T @ x
        b = b + np.linalg.solve(h, x.T @ (y - p))
    p = 1 / (1 + np.exp(-x @ b))
    h = (x * (p * (1 - p))[:, None]).T @ x
    return b, np.sqrt(np.diag(np.linalg.inv(h)))


def test_cohort_model_matches_independent_fit(spark, sf001):
    pdf = M.model_rows(spark, sf001).toPandas()
    x = pdf[list(M.PREDICTORS)].to_numpy(dtype=float)
    lo, hi = x.min(0), x.max(0)
    x = (x - lo) / np.where(hi == lo, 1.0, hi - lo)
    b, se = _numpy_newton(x, pdf["binary_recovery"].to_numpy(dtype=float))
    rows = {r["predictor"]: r for r in M.logit_inference(spark, sf001).collect()}
    for name, bi, si in zip(M.PREDICTORS, b, se):
        assert rows[name]["coefficient"] == pytest.approx(bi, abs=1e-9)
        assert rows[name]["std_error"] == pytest.approx(si, abs=1e-9)
        assert rows[name]["ci_low"] == pytest.approx(bi - 1.959964 * si, abs=1e-9)


def test_both_execution_paths_agree(spark, sf001):
    rows = M.model_rows(spark, sf001)
    feats = list(M.PREDICTORS)
    design = L.design_table(rows, [], feats, "binary_recovery")
    in_task = L.fit_logit(design, [], feats, "binary_recovery", groups=[()])[()]
    spread = L.fit_logit(design, [], feats, "binary_recovery", groups=[()], in_task_rows=0)[()]
    assert np.allclose(in_task.coefficients, spread.coefficients, atol=1e-10)
    assert np.allclose(in_task.std_errors, spread.std_errors, atol=1e-10)
    assert in_task.log_likelihood == pytest.approx(spread.log_likelihood, abs=1e-8)


def test_fit_statistics(spark, sf001):
    r = M.logit_fit_statistics(spark, sf001).first()
    assert r["converged"] and r["df_model"] == 8 and r["df_resid"] == r["n_obs"] - 9
    assert r["pseudo_r2"] == pytest.approx(1 - r["log_likelihood"] / r["null_log_likelihood"])
    assert r["llr"] == pytest.approx(2 * (r["log_likelihood"] - r["null_log_likelihood"]))


def test_chi2_upper_tail_known_values():
    assert L.chi2_upper_tail(3.841458820694124, 1) == pytest.approx(0.05, abs=1e-12)
    assert L.chi2_upper_tail(5.991464547107979, 2) == pytest.approx(0.05, abs=1e-12)
    assert L.chi2_upper_tail(7.814727903251178, 3) == pytest.approx(0.05, abs=1e-12)
    assert L.chi2_upper_tail(15.50731305586545, 8) == pytest.approx(0.05, abs=1e-12)
    assert L.chi2_upper_tail(-1.0, 4) == 1.0


def test_grouped_fits_report_each_group(spark):
    rows = [("a", 1.0, 1), ("a", 1.0, 1), ("a", 1.0, 1), ("a", 1.0, 0),
            ("b", 1.0, 1), ("b", 1.0, 1)]
    df = spark.createDataFrame(rows, "g string, x double, y int")
    fits = L.fit_logit(L.design_table(df, ["g"], ["x"], "y"), ["g"], ["x"], "y",
                       groups=[("a",), ("b",), ("c",)])
    assert fits[("a",)].coefficients[0] == pytest.approx(math.log(3), abs=1e-10)
    assert "single label class" in fits[("b",)].error
    assert "empty input" in fits[("c",)].error


def test_predict_threshold_is_strict(spark, sf001):
    scored = M.logit_predict(spark, sf001)
    bad = scored.where("(probability > 0.5) != (predicted = 1)").count()
    assert bad == 0


def test_response_curve_is_monotone(spark, sf001):
    probs = [r["probability"] for r in M.response_curve(spark, sf001).orderBy("decile").collect()]
    diffs = np.diff(probs)
    assert np.all(diffs > 0) or np.all(diffs < 0)


def test_provider_models_match_independent_fits(spark, sf001):
    """Each listed provider's model equals a NumPy fit on that provider's rows alone."""
    pdf = M.cohort_base(spark, sf001).where("indices_converted BETWEEN 1 AND 10").select(
        "OrgID_Provider", "binary_recovery", *M.PREDICTORS).toPandas()
    out = M.provider_recovery_models(spark, sf001).collect()
    providers = {r["OrgID_Provider"] for r in out}
    assert providers == set(M.DEFAULT.providers)
    fitted = 0
    for provider, part in pdf.groupby("OrgID_Provider"):
        rows = {r["predictor"]: r for r in out if r["OrgID_Provider"] == provider}
        if None in rows:
            assert rows[None]["error"]
            continue
        x = part[list(M.PREDICTORS)].to_numpy(dtype=float)
        lo, hi = x.min(0), x.max(0)
        x = (x - lo) / np.where(hi == lo, 1.0, hi - lo)
        b, se = _numpy_newton(x, part["binary_recovery"].to_numpy(dtype=float))
        for name, bi, si in zip(M.PREDICTORS, b, se):
            assert rows[name]["coefficient"] == pytest.approx(bi, rel=1e-6, abs=1e-8)
            assert rows[name]["std_error"] == pytest.approx(si, rel=1e-6, abs=1e-8)
            assert rows[name]["n_obs"] == len(part)
        fitted += 1
    assert fitted > 0


def test_univariate_logits_match_independent_fits(spark, sf001):
    """Each predictor alone, with an intercept, equals a NumPy fit on the model rows."""
    pdf = M.model_rows(spark, sf001).toPandas()
    y = pdf["binary_recovery"].to_numpy(dtype=float)
    got = {r["predictor"]: r for r in M.univariate_logits(spark, sf001).collect()}
    assert set(got) == set(M.PREDICTORS)
    for name in M.PREDICTORS:
        col = pdf[name].to_numpy(dtype=float)
        assert got[name]["n_obs"] == len(pdf)
        if col.min() == col.max():
            assert got[name]["coefficient"] is None
            continue
        b, se = _numpy_newton(np.column_stack([np.ones(len(col)), col]), y)
        assert got[name]["intercept"] == pytest.approx(b[0], abs=1e-8)
        assert got[name]["coefficient"] == pytest.approx(b[1], abs=1e-8)
        assert got[name]["std_error"] == pytest.approx(se[1], abs=1e-8)
        assert got[name]["odds_ratio"] == pytest.approx(math.exp(b[1]), rel=1e-8)


def test_univariate_logits_leave_out_constant_predictors_alone(spark, sf001):
    got = {r["predictor"]: r for r in M.univariate_logits(spark, sf001, StudyConfig(deciles=(3,))).collect()}
    assert got["indices_converted"]["coefficient"] is None and got["six_week_wait"]["coefficient"] is not None
    with pytest.raises(L.ModelFitError, match="empty input"):
        M.univariate_logits(spark, sf001, StudyConfig(deciles=(99,)))
