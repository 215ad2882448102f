"""Evaluation aggregates on hand-built scored rows."""

import pytest

from outcomelab.operators import evaluation as E


def _scored(spark, cells):
    rows = []
    for (actual, predicted), n in cells.items():
        rows += [(actual, predicted, 0.9 if predicted else 0.1)] * n
    return spark.createDataFrame(rows, "actual int, predicted int, probability double")


def test_metrics_textbook_definitions(spark):
    df = _scored(spark, {(0, 0): 5, (0, 1): 1, (1, 0): 2, (1, 1): 2})
    r = E.classification_metrics(df).first()
    assert (r["tn"], r["fp"], r["fn"], r["tp"]) == (5, 1, 2, 2)
    assert r["precision"] == pytest.approx(2 / 3)
    assert r["recall"] == pytest.approx(1 / 2)
    assert r["accuracy"] == pytest.approx(0.7)
    assert r["f1"] == pytest.approx(4 / 7)


def test_zero_denominators_give_null(spark):
    df = _scored(spark, {(0, 0): 3})
    r = E.classification_metrics(df).first()
    assert r["precision"] is None and r["recall"] is None and r["f1"] is None
    assert r["accuracy"] == 1.0
    empty = spark.createDataFrame([], "actual int, predicted int, probability double")
    a = E.accuracy(empty).first()
    assert (a["n_obs"], a["correct"], a["accuracy"]) == (0, 0, None)


def test_confusion_matrix_always_four_cells(spark):
    got = {(r["actual"], r["predicted"]): r["rows"] for r in
           E.confusion_matrix(_scored(spark, {(1, 1): 4})).collect()}
    assert got == {(0, 0): 0, (0, 1): 0, (1, 0): 0, (1, 1): 4}


def test_crosstab_margins(spark):
    df = _scored(spark, {(0, 0): 5, (0, 1): 1, (1, 0): 2, (1, 1): 2})
    got = {(r["actual"], r["predicted"]): r["rows"] for r in E.crosstab_with_margins(df).collect()}
    assert got == {("0", "0"): 5, ("0", "1"): 1, ("0", "All"): 6, ("1", "0"): 2, ("1", "1"): 2,
                   ("1", "All"): 4, ("All", "0"): 7, ("All", "1"): 3, ("All", "All"): 10}


def test_threshold_sweep(spark):
    rows = [(1, 0, 0.5), (0, 0, 0.05), (1, 1, 0.97), (0, 1, 0.6), (1, 0, 0.3), (0, 0, 0.2)]
    df = spark.createDataFrame(rows, "actual int, predicted int, probability double")
    out = {r["threshold"]: r for r in E.threshold_sweep(df).collect()}
    assert len(out) == 20 and sorted(out) == list(E.SWEEP_CUTOFFS)
    # A probability equal to the cut-off is negative.
    at_half = out[0.5]
    assert (at_half["tn"], at_half["fp"], at_half["fn"], at_half["tp"]) == (2, 1, 2, 1)
    # A zero cell keeps the counts but blanks every metric.
    top = out[0.99]
    assert top["tp"] == 0 and top["precision"] is None and top["f1"] is None
    positives = [out[c]["tp"] + out[c]["fp"] for c in E.SWEEP_CUTOFFS]
    assert positives == sorted(positives, reverse=True)
