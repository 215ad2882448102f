"""Unpenalised maximum-likelihood logistic regression on Spark.

The fit is Newton-Raphson (iteratively reweighted least squares). Each iteration is one
Spark aggregation that returns, per model group, the gradient, the observed information
matrix ``sum w p (1-p) x x'`` and the log-likelihood; only those k x k summaries reach
the Spark driver, which solves the k x k Newton step -- the same division of work as
MLlib's IRLS. Many models (one per group: segment, symptom, predictor...) are fitted in
the same passes.

The input is a *design* table: one row per distinct (group, predictors, label) with a
weight column counting the rows it stands for. Aggregating rows that way first is
exact (the likelihood is a sum over rows) and, with discrete predictors, shrinks the
data the iterations read to a few thousand rows whatever the cohort size.

Two execution paths share the same algorithm and results. When every group's design
has at most ``in_task_rows`` rows (checked on the materialised design before fitting),
each group's iterations run inside one task of a single ``applyInPandas`` job, so any
number of models costs one pass. Otherwise each iteration is a distributed
aggregation as described above.

Checks before fitting, reported per group: no rows, a single label class, a constant
predictor, collinear predictors; and after: no convergence (as with perfect
separation). Standard errors are square roots of the diagonal of the inverse observed
information at the estimate; p-values are two-sided normal tails.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from outcomelab.session import cut_lineage, local_table, spread

try:
    from pyspark import cloudpickle
except ImportError:
    cloudpickle = None

# The in-task fit ships this module's functions to Python workers by value, so
# executors need no copy of the package.
if cloudpickle is not None:
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

Z_95 = 1.959964
INTERCEPT = "intercept"
# How the message of a fit begins that failed because a predictor has one value alone.
CONSTANT = "constant predictor"


class ModelFitError(ValueError):
    """A model could not be fitted; the message names the cause."""


@dataclass
class LogitFit:
    group: tuple
    names: list[str]
    coefficients: np.ndarray | None = None
    std_errors: np.ndarray | None = None
    n_obs: float = 0.0
    n_pos: float = 0.0
    rank: int = 0
    log_likelihood: float | None = None
    converged: bool = False
    iterations: int = 0
    error: str | None = None
    _hessian: np.ndarray | None = field(default=None, repr=False)

    @property
    def ok(self) -> bool:
        return self.error is None

    def raise_if_failed(self) -> "LogitFit":
        if self.error is not None:
            raise ModelFitError(self.error)
        return self

    @property
    def covariance(self) -> np.ndarray:
        """The inverse observed information at the estimate."""
        return np.linalg.inv(self._hessian)

    @property
    def null_log_likelihood(self) -> float:
        n, ybar = self.n_obs, self.n_pos / self.n_obs
        return n * (_xlogx(ybar) + _xlogx(1.0 - ybar))

    @property
    def z(self) -> np.ndarray:
        return self.coefficients / self.std_errors

    @property
    def p_values(self) -> np.ndarray:
        return np.array([normal_two_sided_p(v) for v in self.z])

    @property
    def df_model(self) -> int:
        return self.rank - 1

    @property
    def df_resid(self) -> int:
        return int(round(self.n_obs)) - self.rank

    @property
    def pseudo_r2(self) -> float:
        return 1.0 - self.log_likelihood / self.null_log_likelihood

    @property
    def llr(self) -> float:
        return 2.0 * (self.log_likelihood - self.null_log_likelihood)

    @property
    def llr_p_value(self) -> float:
        return chi2_upper_tail(self.llr, self.df_model)


def _xlogx(v: float) -> float:
    return 0.0 if v <= 0.0 else v * math.log(v)


def normal_two_sided_p(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2.0))


def chi2_upper_tail(x: float, df: int) -> float:
    """P(X > x) for a chi-square variable with whole ``df``; 1 when x <= 0."""
    if x <= 0.0:
        return 1.0
    if df <= 0:
        return 0.0
    half = x / 2.0
    if df % 2 == 0:
        term, total = 1.0, 1.0
        for i in range(1, df // 2):
            term *= half / i
            total += term
        return min(1.0, math.exp(-half) * total)
    root = math.sqrt(x)
    total, term = 0.0, root
    for i in range(1, (df - 1) // 2 + 1):
        if i > 1:
            term *= x / (2 * i - 1)
        total += term
    return min(1.0, math.erfc(root / math.sqrt(2.0))
               + math.sqrt(2.0 / math.pi) * math.exp(-half) * total)


# ---------------------------------------------------------------------------
# Design tables
# ---------------------------------------------------------------------------

def design_table(df: DataFrame, group_cols: Sequence[str], features: Sequence[str],
                 label: str, weight: str | None = None) -> DataFrame:
    """One row per distinct (group, features, label) with weight ``_w`` (partial agg)."""
    w = F.sum(weight) if weight else F.count(F.lit(1))
    return (df.groupBy(*group_cols, *features, label)
            .agg(w.cast("double").alias("_w")))


def _softplus(eta: Column) -> Column:
    return F.greatest(eta, F.lit(0.0)) + F.log1p(F.exp(-F.abs(eta)))


def _stats_exprs(xs: list[Column], eta: Column, y: Column, w: Column) -> list[Column]:
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
    out = [F.sum(w).alias("_n"), F.sum(w * y).alias("_npos"),
           F.sum(w * (y * eta - _softplus(eta))).alias("_ll")]
    for i, xi in enumerate(xs):
        out.append(F.sum(w * (y - p) * xi).alias(f"_g{i}"))
    for i in range(len(xs)):
        for j in range(i, len(xs)):
            out.append(F.sum(w * p * (F.lit(1.0) - p) * xs[i] * xs[j]).alias(f"_h{i}_{j}"))
    return out


def _unpack(row, k: int) -> tuple[float, float, float, np.ndarray, np.ndarray]:
    g = np.array([row[f"_g{i}"] or 0.0 for i in range(k)], dtype=float)
    h = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            h[i, j] = h[j, i] = row[f"_h{i}_{j}"] or 0.0
    return (row["_n"] or 0.0, row["_npos"] or 0.0, row["_ll"] or 0.0, g, h)


def fit_logit(design: DataFrame, group_cols: Sequence[str], features: Sequence[str],
              label: str, intercept: bool = False, max_iter: int = 35,
              tol: float = 1e-10, groups: Sequence[tuple] | None = None,
              materialize: bool = True, in_task_rows: int = 200_000) -> dict[tuple, LogitFit]:
    """Fit one logistic regression per group of a design table.

    ``design`` comes from ``design_table``. ``groups`` lists the groups to report
    (groups absent from the data are reported as empty); by default the groups present.
    Returns {group tuple: LogitFit}.
    """
    g = list(group_cols)
    names = ([INTERCEPT] if intercept else []) + list(features)
    k = len(names)
    spark = design.sparkSession
    if materialize:
        design = cut_lineage(design)

    xs = ([F.lit(1.0)] if intercept else []) + [F.col(c).cast("double") for c in features]
    y, w = F.col(label).cast("double"), F.col("_w")

    # Pre-checks: counts, classes and per-feature ranges in one pass.
    checks = [F.sum(w).alias("_n"), F.sum(w * y).alias("_npos"), F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(features):
        checks += [F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}")]
    present = {tuple(r[c] for c in g): r for r in design.groupBy(*g).agg(*checks).collect()}
    wanted = list(groups) if groups is not None else list(present)

    fits: dict[tuple, LogitFit] = {}
    active: dict[tuple, np.ndarray] = {}
    for key in wanted:
        fit = LogitFit(group=key, names=names)
        fits[key] = fit
        r = present.get(key)
        if r is None or not r["_n"]:
            fit.error = "empty input: no rows to fit"
            continue
        fit.n_obs, fit.n_pos = float(r["_n"]), float(r["_npos"])
        if fit.n_pos <= 0 or fit.n_pos >= fit.n_obs:
            fit.error = "single label class: every row has the same outcome"
            continue
        # Without an intercept only an all-zero column (what a constant predictor becomes
        # after min-max scaling) cannot be estimated; with one, any constant column.
        const = [c for i, c in enumerate(features) if r[f"_lo{i}"] == r[f"_hi{i}"]
                 and (intercept or r[f"_lo{i}"] == 0)]
        if const:
            fit.error = f"{CONSTANT}: " + ", ".join(const)
            continue
        active[key] = np.zeros(k)

    largest = max((present[key]["_rows"] for key in active), default=0)
    if active and largest <= in_task_rows:
        _fit_in_tasks(design, g, features, label, intercept, max_iter, tol, fits, active)
        return _finish(fits, max_iter)

    steps: dict[tuple, float] = {}
    for it in range(max_iter + 1):
        if not active:
            break
        rows = _aggregate_stats(spark, design, g, xs, y, w, active, k)
        next_active: dict[tuple, np.ndarray] = {}
        for key, beta in active.items():
            fit = fits[key]
            n, npos, ll, grad, hess = _unpack(rows[key], k)
            fit.log_likelihood, fit._hessian, fit.iterations = ll, hess, it
            if it == 0:
                fit.rank = int(np.linalg.matrix_rank(hess))
                if fit.rank < k:
                    fit.error = "collinear predictors: the predictor matrix has rank " \
                                f"{fit.rank} < {k}"
                    continue
            if it > 0 and steps[key] <= tol * max(1.0, float(np.max(np.abs(beta)))):
                fit.converged = True
                fit.coefficients = beta
                continue
            if it == max_iter:
                break
            try:
                step = np.linalg.solve(hess, grad)
            except np.linalg.LinAlgError:
                fit.error = "collinear predictors: singular information matrix"
                continue
            if not np.all(np.isfinite(step)):
                fit.error = "no convergence: the Newton step is not finite"
                continue
            steps[key] = float(np.max(np.abs(step)))
            next_active[key] = beta + step
        active = next_active
    return _finish(fits, max_iter)


def _finish(fits: dict[tuple, LogitFit], max_iter: int) -> dict[tuple, LogitFit]:
    for fit in fits.values():
        if fit.error is None and not fit.converged:
            fit.error = (f"no convergence after {max_iter} iterations "
                         "(perfect or quasi-complete separation?)")
        if fit.error is None:
            try:
                cov = np.linalg.inv(fit._hessian)
            except np.linalg.LinAlgError:
                fit.error = "collinear predictors: singular information matrix"
                continue
            diag = np.diag(cov)
            if np.any(diag <= 0) or not np.all(np.isfinite(diag)):
                fit.error = "no convergence: information matrix not positive definite"
                continue
            fit.std_errors = np.sqrt(diag)
    return fits


def newton_logit(x: np.ndarray, y: np.ndarray, w: np.ndarray, max_iter: int, tol: float) -> dict:
    """Newton-Raphson on one small weighted design (runs inside a Spark task)."""
    k = x.shape[1]
    beta = np.zeros(k)
    out = {"rank": 0, "error": None, "converged": False}
    step_size = None
    for it in range(max_iter + 1):
        eta = x @ beta
        p = np.exp(-np.logaddexp(0.0, -eta))
        ll = float(np.sum(w * (y * eta - (np.maximum(eta, 0.0) + np.log1p(np.exp(-np.abs(eta)))))))
        grad = x.T @ (w * (y - p))
        hess = (x * (w * p * (1.0 - p))[:, None]).T @ x
        out.update(beta=beta, hess=hess, ll=ll, iterations=it)
        if it == 0:
            out["rank"] = int(np.linalg.matrix_rank(hess))
            if out["rank"] < k:
                out["error"] = ("collinear predictors: the predictor matrix has rank "
                                f"{out['rank']} < {k}")
                return out
        if step_size is not None and step_size <= tol * max(1.0, float(np.max(np.abs(beta)))):
            out["converged"] = True
            return out
        if it == max_iter:
            return out
        try:
            step = np.linalg.solve(hess, grad)
        except np.linalg.LinAlgError:
            out["error"] = "collinear predictors: singular information matrix"
            return out
        if not np.all(np.isfinite(step)):
            out["error"] = "no convergence: the Newton step is not finite"
            return out
        step_size = float(np.max(np.abs(step)))
        beta = beta + step
    return out


def _fit_in_tasks(design: DataFrame, g: list[str], features: Sequence[str], label: str,
                  intercept: bool, max_iter: int, tol: float, fits: dict[tuple, LogitFit],
                  active: dict[tuple, np.ndarray]) -> None:
    import pandas as pd

    feats = list(features)
    k = len(feats) + (1 if intercept else 0)
    group_fields = [T.StructField(c, design.schema[c].dataType, True) for c in g]
    schema = T.StructType(group_fields + [
        T.StructField("_beta", T.ArrayType(T.DoubleType())),
        T.StructField("_hess", T.ArrayType(T.DoubleType())),
        T.StructField("_ll", T.DoubleType()), T.StructField("_conv", T.BooleanType()),
        T.StructField("_iters", T.IntegerType()), T.StructField("_rank", T.IntegerType()),
        T.StructField("_err", T.StringType())])

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        # Rows arrive in shuffle order; a fixed order makes every sum, and so the fit
        # (down to which check a diverging fit trips first), the same on every run.
        pdf = pdf.sort_values(feats + [label, "_w"], kind="mergesort", ignore_index=True)
        x = pdf[feats].to_numpy(dtype=float)
        if intercept:
            x = np.hstack([np.ones((len(pdf), 1)), x])
        res = newton_logit(x, pdf[label].to_numpy(dtype=float), pdf["_w"].to_numpy(dtype=float),
                           max_iter, tol)
        row = {c: pdf[c].iloc[0] for c in g}
        row.update(_beta=[float(v) for v in res["beta"]],
                   _hess=[float(v) for v in res["hess"].ravel()], _ll=res["ll"],
                   _conv=res["converged"], _iters=res["iterations"], _rank=res["rank"],
                   _err=res["error"])
        return pd.DataFrame([row])

    data = design.select(*g, *feats, label, "_w")
    if g:
        # One partition per core: the fits, not the few bytes of design rows, are the work.
        results = (spread(data, *g, at_most=len(active)).groupBy(*g)
                   .applyInPandas(fit_group, schema).collect())
    else:
        results = data.withColumn("_one", F.lit(0)).groupBy("_one").applyInPandas(
            lambda pdf: fit_group(pdf.drop(columns=["_one"])), schema).collect()
    for r in results:
        key = tuple(r[c] for c in g)
        if key not in active:
            continue
        fit = fits[key]
        fit.coefficients = np.array(r["_beta"])
        fit._hessian = np.array(r["_hess"]).reshape(k, k)
        fit.log_likelihood, fit.converged = r["_ll"], r["_conv"]
        fit.iterations, fit.rank, fit.error = r["_iters"], r["_rank"], r["_err"]


def _aggregate_stats(spark, design: DataFrame, g: list[str], xs: list[Column], y: Column,
                     w: Column, active: dict[tuple, np.ndarray], k: int) -> dict:
    if not g:
        beta = next(iter(active.values()))
        eta = F.lit(0.0)
        for b, x in zip(beta, xs):
            eta = eta + F.lit(float(b)) * x
        row = design.agg(*_stats_exprs(xs, eta, y, w)).collect()[0]
        return {(): row}
    schema = T.StructType(
        [T.StructField(c, design.schema[c].dataType, True) for c in g]
        + [T.StructField("_beta", T.ArrayType(T.DoubleType()), False)])
    betas = local_table(
        spark,
        [(*key, [float(b) for b in beta]) for key, beta in active.items()], schema)
    joined = design.join(F.broadcast(betas), [design[c].eqNullSafe(betas[c]) for c in g])
    joined = joined.select(*[design[c].alias(c) for c in g],
                           *[design[c] for c in design.columns if c not in g], "_beta")
    eta = F.lit(0.0)
    for i, x in enumerate(xs):
        eta = eta + F.col("_beta")[i] * x
    rows = joined.groupBy(*g).agg(*_stats_exprs(xs, eta, y, w)).collect()
    return {tuple(r[c] for c in g): r for r in rows}


def linear_predictor(names: Sequence[str], coefficients: Sequence[float]) -> Column:
    """Σ βᵢ xᵢ over the named columns (``intercept`` adds the constant term)."""
    eta = F.lit(0.0)
    for name, b in zip(names, coefficients):
        term = F.lit(float(b)) if name == INTERCEPT else F.lit(float(b)) * F.col(name).cast("double")
        eta = eta + term
    return eta


def probability(eta: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
