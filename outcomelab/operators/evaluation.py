"""Classifier evaluation as single-pass aggregates.

Input: scored rows with the actual class, the predicted class and the probability.
Every report is one aggregation pass (``count_if`` per cell), reshaped with ``stack``,
so the four cells are always present even when a cell has no rows. Division by zero
gives NULL (``try_divide``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Probability cut-offs of the threshold sweep: 0.05 to 0.95 in steps of 0.05, then 0.99.
SWEEP_CUTOFFS = tuple(round(0.05 * i, 2) for i in range(1, 20)) + (0.99,)


def _cells(actual: Column, predicted: Column, group_cols: Sequence[str] = ()) -> list[Column]:
    return [
        F.count_if((actual == 0) & (predicted == 0)).alias("tn"),
        F.count_if((actual == 0) & (predicted == 1)).alias("fp"),
        F.count_if((actual == 1) & (predicted == 0)).alias("fn"),
        F.count_if((actual == 1) & (predicted == 1)).alias("tp"),
    ]


def confusion_cells(scored: DataFrame, actual: str = "actual", predicted: str = "predicted",
                    group_cols: Sequence[str] = ()) -> DataFrame:
    """One row (per group) with tn, fp, fn, tp."""
    return scored.groupBy(*group_cols).agg(*_cells(F.col(actual), F.col(predicted)))


def metrics_from_cells(cells: DataFrame) -> DataFrame:
    """Precision, recall, accuracy and F1 (textbook definitions) from the four cells."""
    tn, fp, fn, tp = (F.col(c).cast("double") for c in ("tn", "fp", "fn", "tp"))
    precision = F.try_divide(tp, tp + fp)
    recall = F.try_divide(tp, tp + fn)
    out = cells.withColumns({"precision": precision, "recall": recall,
                             "accuracy": F.try_divide(tp + tn, tp + tn + fp + fn)})
    return out.withColumn("f1", F.try_divide(F.lit(2.0) * F.col("precision") * F.col("recall"),
                                             F.col("precision") + F.col("recall")))


def confusion_matrix(scored: DataFrame, actual: str = "actual",
                     predicted: str = "predicted") -> DataFrame:
    """Four rows (actual, predicted, rows), empty cells giving 0."""
    return confusion_cells(scored, actual, predicted).selectExpr(
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, rows)"
    ).select(F.col("actual").cast("int"), F.col("predicted").cast("int"),
             F.col("rows").cast("bigint"))


def accuracy(scored: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """n_obs, correct and their ratio (NULL when there are no rows)."""
    return scored.agg(F.count(F.lit(1)).alias("n_obs"),
                      F.count_if(F.col(actual) == F.col(predicted)).alias("correct")).select(
        F.col("n_obs").cast("bigint"), F.col("correct").cast("bigint"),
        F.try_divide(F.col("correct").cast("double"), F.col("n_obs").cast("double")).alias("accuracy"))


def classification_metrics(scored: DataFrame, actual: str = "actual",
                           predicted: str = "predicted") -> DataFrame:
    return metrics_from_cells(confusion_cells(scored, actual, predicted))


def crosstab_with_margins(scored: DataFrame, actual: str = "actual",
                          predicted: str = "predicted") -> DataFrame:
    """Nine rows: each class pair plus 'All' row, column and grand totals."""
    return confusion_cells(scored, actual, predicted).selectExpr(
        "stack(9, '0', '0', tn, '0', '1', fp, '0', 'All', tn + fp, "
        "'1', '0', fn, '1', '1', tp, '1', 'All', fn + tp, "
        "'All', '0', tn + fn, 'All', '1', fp + tp, 'All', 'All', tn + fp + fn + tp) "
        "AS (actual, predicted, rows)").select(
        "actual", "predicted", F.col("rows").cast("bigint"))


def threshold_sweep(scored: DataFrame, actual: str = "actual", probability: str = "probability",
                    cutoffs: Sequence[float] = SWEEP_CUTOFFS) -> DataFrame:
    """Confusion cells and metrics at each cut-off (positive when p > cut-off), one pass.

    The metrics are NULL at a cut-off where any cell is 0.
    """
    a, p = F.col(actual), F.col(probability)
    aggs = []
    for i, c in enumerate(cutoffs):
        pos = p > F.lit(float(c))
        aggs += [F.count_if((a == 0) & ~pos).alias(f"tn{i}"), F.count_if((a == 0) & pos).alias(f"fp{i}"),
                 F.count_if((a == 1) & ~pos).alias(f"fn{i}"), F.count_if((a == 1) & pos).alias(f"tp{i}")]
    wide = scored.agg(*aggs)
    args = ", ".join(f"CAST({float(c)!r} AS DOUBLE), tn{i}, fp{i}, fn{i}, tp{i}"
                     for i, c in enumerate(cutoffs))
    long = wide.selectExpr(f"stack({len(cutoffs)}, {args}) AS (threshold, tn, fp, fn, tp)")
    long = long.select("threshold", *[F.col(c).cast("bigint").alias(c) for c in ("tn", "fp", "fn", "tp")])
    any_zero = (F.col("tn") == 0) | (F.col("fp") == 0) | (F.col("fn") == 0) | (F.col("tp") == 0)
    out = metrics_from_cells(long)
    for m in ("precision", "recall", "accuracy", "f1"):
        out = out.withColumn(m, F.when(any_zero, F.lit(None).cast("double")).otherwise(F.col(m)))
    return out


def area_under_curve(scored: DataFrame, by: str) -> DataFrame:
    """``auc`` per group: the share of (positive, negative) pairs ranked the right way round.

    ``scored`` has ``actual``, ``probability`` and the number ``weight`` of rows that a row stands
    for. Equal probabilities count half; a group without such pairs has NULL. Rows are first
    counted per probability, so a group is as large as it has distinct scores.
    """
    positive = F.sum(F.when(F.col("actual") == 1, F.col("weight")).otherwise(0.0))
    levels = scored.groupBy(by, "probability").agg(
        positive.alias("positive"), (F.sum("weight") - positive).alias("negative"))
    up_to = F.sum("negative").over(Window.partitionBy(by).orderBy("probability"))
    right = F.sum(F.col("positive") * (F.col("up_to") - F.col("negative") / 2))
    return levels.withColumn("up_to", up_to).groupBy(by).agg(
        F.try_divide(right, F.sum("positive") * F.sum("negative")).alias("auc"))
