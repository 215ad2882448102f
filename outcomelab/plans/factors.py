"""Jobs about how the study's factors work together.

Both read the design table of distinct (predictors, label) rows with counts, so the cohort is
read once.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outcomelab.config import DEFAULT, StudyConfig
from outcomelab.operators import logit as L
from outcomelab.operators.cohort import LABEL, PREDICTORS
from outcomelab.operators.split import apply_minmax_literal, collect_bounds, minmax_bounds
from outcomelab.plans.models import model_rows
from outcomelab.session import cut_lineage, local_table

PRODUCT = "product"
#: The more deprived half of the deciles ends with this one.
MORE_DEPRIVED_TO = 5
LESS_DEPRIVED = "less_deprived"
UNEXPLAINED = "unexplained"


def product_sums(rows: DataFrame, columns: list[str], weight: str) -> np.ndarray:
    """Weighted sums of the products of every two columns, after a first column of ones."""
    values = [F.lit(1.0), *[F.col(c).cast("double") for c in columns]]
    sums = rows.agg(F.array(*[F.coalesce(F.sum(F.col(weight) * a * b), F.lit(0.0))
                              for a in values for b in values]).alias("sums")).first()["sums"]
    return np.array(sums).reshape(len(values), -1)


def correlations(sums: np.ndarray) -> np.ndarray:
    """Pearson correlations of the columns behind ``product_sums``; NaN for a constant one."""
    mean = sums[0, 1:] / sums[0, 0]
    covariance = sums[1:, 1:] / sums[0, 0] - np.outer(mean, mean)
    spread = np.sqrt(np.maximum(np.diag(covariance), 0))
    spread[spread == 0] = np.nan
    return covariance / np.outer(spread, spread)


def factor_interactions(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """How each two factors go together, and whether one changes the other's link with recovery.

    The interaction is the coefficient of the two factors' product beside all nine factors. The 36
    models are fitted in one pass; one that has no unique solution names the cause.
    """
    names = list(PREDICTORS)
    design = cut_lineage(L.design_table(model_rows(spark, source_dir, cfg), [], names, LABEL))
    bounds = collect_bounds(minmax_bounds(design, names), names)
    if any(low is None for low, _ in bounds.values()):
        raise L.ModelFitError("empty input: no rows to fit")
    scaled = apply_minmax_literal(design, names, bounds)
    together = correlations(product_sums(scaled, names, "_w"))
    pairs = list(combinations(range(len(names)), 2))
    products = F.array(*[F.struct(F.lit(i).alias("a"), F.lit(j).alias("b"),
                                  (F.col(names[i]) * F.col(names[j])).alias(PRODUCT)) for i, j in pairs])
    fits = L.fit_logit(scaled.select(F.inline(products), *names, LABEL, "_w"), ["a", "b"], [*names, PRODUCT], LABEL,
                       intercept=True, max_iter=cfg.max_iter, tol=cfg.tol, groups=pairs)
    out = []
    for (i, j), fit in fits.items():
        r = None if np.isnan(together[i, j]) else float(together[i, j])
        found = (float(fit.coefficients[-1]), float(fit.std_errors[-1])) if fit.ok else (None, None)
        out.append((names[i], names[j], r, *found, fit.error))
    return local_table(spark, out, "factor_a string, factor_b string, correlation double, interaction double, "
                                   "std_error double, error string")


def least_squares(sums: np.ndarray, names: list[str]) -> np.ndarray:
    """Coefficients of the last column on a constant and the ``names``, from ``product_sums``."""
    x, y = sums[:-1, :-1], sums[:-1, -1]
    n = x[0, 0]
    if n == 0:
        raise L.ModelFitError("empty input: no rows to fit")
    # All columns are 0 or 1, so a constant one sums to 0 or to the number of rows.
    constant = [name for name, total in zip(names, x[0, 1:]) if total in (0, n)]
    if constant:
        raise L.ModelFitError("constant predictor: " + ", ".join(constant))
    size = np.sqrt(np.diag(x))
    even = x / np.outer(size, size)
    if np.linalg.matrix_rank(even, hermitian=True) < len(x):
        raise L.ModelFitError("collinear predictors: " + ", ".join(names))
    return np.linalg.solve(even, y / size) / size


def deprivation_gap_explained(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The recovery gap between more and less deprived areas, split by what goes with it.

    A factor contributes its effect on recovery times the difference of its shares in the two
    halves; what deprivation itself still explains is the unexplained rest. The contributions sum
    to the gap.
    """
    factors = [p for p in PREDICTORS if p != "indices_converted"]
    less = F.when(F.col("indices_converted") > MORE_DEPRIVED_TO, 1).otherwise(0)
    rows = model_rows(spark, source_dir, cfg).withColumn(LESS_DEPRIVED, less)
    names = [*factors, LESS_DEPRIVED]
    sums = product_sums(L.design_table(rows, [], names, LABEL), [*names, LABEL], "_w")
    half = sums[0, len(names)]
    if half in (0, sums[0, 0]):
        raise L.ModelFitError("no rows in the " + ("less" if half == 0 else "more") + " deprived half")
    effects = least_squares(sums, names)[1:]
    share_less = sums[len(names), 1:len(names)] / half
    share_more = (sums[0, 1:len(names)] - sums[len(names), 1:len(names)]) / (sums[0, 0] - half)
    out = [(name, float(more), float(less), float(effect), float(effect * (less - more)))
           for name, more, less, effect in zip(factors, share_more, share_less, effects)]
    out.append((UNEXPLAINED, None, None, float(effects[-1]), float(effects[-1])))
    return local_table(spark, out, "factor string, share_more double, share_less double, effect double, "
                                   "contribution double")
