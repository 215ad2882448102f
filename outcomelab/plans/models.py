"""Recovery models fitted over the whole cohort, their scores and evaluations.

Model rows are the feature-table rows with a deprivation decile of 1 to 10, every
repeat counted. Predictors are min-max scaled over those rows. The fit reads a design
table of distinct (predictors, label) rows with counts -- with these discrete
predictors at most a few thousand rows -- so the Newton iterations never rescan the
cohort; scoring is a column expression over the feature table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outcomelab.config import DEFAULT, StudyConfig
from outcomelab.operators import evaluation as E
from outcomelab.operators import logit as L
from outcomelab.operators.cohort import LABEL, PREDICTORS, ROW_KEY, TREATMENT_FACTORS
from outcomelab.operators.segments import SYMPTOM_CHOICES, symptom_choice
from outcomelab.operators.split import (apply_minmax_grouped, apply_minmax_literal,
                                        collect_bounds, minmax_bounds)
from outcomelab.plans.cohort import cohort_base, feature_table
from outcomelab.session import cut_lineage, local_table


def predictors(include_treatment_factors: bool = True) -> list[str]:
    if include_treatment_factors:
        return list(PREDICTORS)
    return [p for p in PREDICTORS if p not in TREATMENT_FACTORS]


def model_rows(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    return feature_table(spark, source_dir, cfg).where(F.col("indices_converted").isin(*cfg.deciles))


@dataclass
class FittedModel:
    fit: L.LogitFit
    features: list[str]
    bounds: dict

    def score(self, rows: DataFrame) -> DataFrame:
        """Rows with ``probability`` and ``predicted`` (1 iff probability > 0.5)."""
        scaled = apply_minmax_literal(rows, self.features, self.bounds)
        eta = L.linear_predictor(self.fit.names, self.fit.coefficients)
        return (scaled.withColumn("probability", L.probability(eta))
                .withColumn("predicted", F.when(F.col("probability") > 0.5, F.lit(1))
                            .otherwise(F.lit(0))))


def fit_scaled_model(rows: DataFrame, features: Sequence[str], cfg: StudyConfig,
                     intercept: bool = False, design: DataFrame | None = None,
                     bounds: dict | None = None) -> FittedModel:
    """Min-max scale ``features`` by their bounds over ``rows`` and fit.

    The fit and the bounds both read the design table of distinct (features, label) rows
    with counts: the minimum and maximum over distinct rows are those over all rows.
    ``design`` may be given already materialised -- any design over a superset of
    ``features`` built from the same rows, re-aggregated here to ``features`` -- and
    ``bounds`` ({feature: (min, max)}) when already known.
    """
    features = list(features)
    if design is None:
        design = cut_lineage(L.design_table(rows, [], features, LABEL))
    elif set(design.columns) != set(features) | {LABEL, "_w"}:
        design = design.groupBy(*features, LABEL).agg(F.sum("_w").alias("_w"))
    if bounds is None:
        bounds = collect_bounds(minmax_bounds(design, features), features)
    if any(lo is None for lo, _ in bounds.values()):
        raise L.ModelFitError("empty input: no rows to fit")
    scaled = apply_minmax_literal(design, features, bounds)
    fits = L.fit_logit(scaled, [], features, LABEL, intercept=intercept,
                       max_iter=cfg.max_iter, tol=cfg.tol, groups=[()], materialize=False)
    return FittedModel(fits[()].raise_if_failed(), features, bounds)


def cohort_model(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT,
                 include_treatment_factors: bool = True, intercept: bool = False) -> FittedModel:
    rows = model_rows(spark, source_dir, cfg)
    return fit_scaled_model(rows, predictors(include_treatment_factors), cfg, intercept)


def inference_frame(spark: SparkSession, fit: L.LogitFit) -> DataFrame:
    rows = []
    for name, b, se, z, p in zip(fit.names, fit.coefficients, fit.std_errors, fit.z, fit.p_values):
        rows.append((name, float(b), float(se), float(z), float(p),
                     float(b - L.Z_95 * se), float(b + L.Z_95 * se)))
    return local_table(
        spark,
        rows, "predictor string, coefficient double, std_error double, z double, "
              "p_value double, ci_low double, ci_high double")


def logit_fit(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT,
              include_treatment_factors: bool = True) -> DataFrame:
    """One coefficient per predictor of the no-intercept recovery model."""
    m = cohort_model(spark, source_dir, cfg, include_treatment_factors)
    return local_table(
        spark,
        [(n, float(b)) for n, b in zip(m.fit.names, m.fit.coefficients)],
        "predictor string, coefficient double")


def logit_inference(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT,
                    include_treatment_factors: bool = True) -> DataFrame:
    """Coefficient, standard error, z, p-value and 95% interval per predictor."""
    m = cohort_model(spark, source_dir, cfg, include_treatment_factors)
    return inference_frame(spark, m.fit)


def fit_statistics_frame(spark: SparkSession, fit: L.LogitFit) -> DataFrame:
    row = (int(round(fit.n_obs)), int(fit.df_model), int(fit.df_resid), float(fit.log_likelihood),
           float(fit.null_log_likelihood), float(fit.pseudo_r2), float(fit.llr),
           float(fit.llr_p_value), bool(fit.converged))
    return local_table(
        spark,
        [row], "n_obs bigint, df_model bigint, df_resid bigint, log_likelihood double, "
               "null_log_likelihood double, pseudo_r2 double, llr double, llr_p_value double, "
               "converged boolean")


def logit_fit_statistics(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT,
                         include_treatment_factors: bool = True) -> DataFrame:
    """Rows, degrees of freedom, log-likelihoods, pseudo R-squared and LR test."""
    m = cohort_model(spark, source_dir, cfg, include_treatment_factors)
    return fit_statistics_frame(spark, m.fit)


def logit_with_intercept(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT,
                         include_treatment_factors: bool = True) -> DataFrame:
    """The recovery model with an intercept term, with inference for every term."""
    m = cohort_model(spark, source_dir, cfg, include_treatment_factors, intercept=True)
    return inference_frame(spark, m.fit)


def scored_cohort(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT,
                  include_treatment_factors: bool = True) -> DataFrame:
    """Model rows with probability and class. The rows are built once and materialised:
    the fit reads them (as its design table) and scoring reads them again."""
    rows = cut_lineage(model_rows(spark, source_dir, cfg))
    m = fit_scaled_model(rows, predictors(include_treatment_factors), cfg)
    return m.score(rows)


def logit_predict(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT,
                  include_treatment_factors: bool = True) -> DataFrame:
    """Every model row scored: probability of recovery and predicted class."""
    return scored_cohort(spark, source_dir, cfg, include_treatment_factors).select(
        *ROW_KEY, LABEL, "probability", "predicted")


def _evaluation_input(spark, source_dir, cfg) -> DataFrame:
    return scored_cohort(spark, source_dir, cfg).select(
        F.col(LABEL).alias("actual"), "predicted", "probability")


def confusion_matrix(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Scored rows counted by actual and predicted class; all four cells."""
    return E.confusion_matrix(_evaluation_input(spark, source_dir, cfg))


def accuracy(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    return E.accuracy(_evaluation_input(spark, source_dir, cfg))


def classification_metrics(spark: SparkSession, source_dir: str,
                           cfg: StudyConfig = DEFAULT) -> DataFrame:
    return E.classification_metrics(_evaluation_input(spark, source_dir, cfg))


def crosstab_with_margins(spark: SparkSession, source_dir: str,
                          cfg: StudyConfig = DEFAULT) -> DataFrame:
    return E.crosstab_with_margins(_evaluation_input(spark, source_dir, cfg))


def threshold_sweep(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    return E.threshold_sweep(_evaluation_input(spark, source_dir, cfg))


def univariate_logits(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Each predictor alone, unscaled, with an intercept: one fit per predictor at once.

    The nine-predictor design table is unpivoted to (predictor, x, label, weight) and
    re-aggregated, then all nine models are fitted in the same Newton passes. A
    constant predictor gives NULL fitted values; any other failed fit ends the job.
    """
    rows = model_rows(spark, source_dir, cfg)
    design = L.design_table(rows, [], list(PREDICTORS), LABEL)
    args = ", ".join(f"'{p}', CAST(`{p}` AS DOUBLE)" for p in PREDICTORS)
    long = design.selectExpr(f"stack({len(PREDICTORS)}, {args}) AS (predictor, x)", LABEL, "_w")
    long = long.groupBy("predictor", "x", LABEL).agg(F.sum("_w").alias("_w"))
    fits = L.fit_logit(long, ["predictor"], ["x"], LABEL, intercept=True, max_iter=cfg.max_iter,
                       tol=cfg.tol, groups=[(p,) for p in PREDICTORS])
    out = []
    for p in PREDICTORS:
        f = fits[(p,)]
        if f.ok or not f.error.startswith(L.CONSTANT):
            f.raise_if_failed()
            out.append((p, float(f.coefficients[0]), float(f.coefficients[1]),
                        float(f.std_errors[1]), float(f.p_values[1]),
                        float(math.exp(f.coefficients[1])), int(round(f.n_obs))))
        else:
            out.append((p, None, None, None, None, None, int(round(f.n_obs))))
    return local_table(
        spark,
        out, "predictor string, intercept double, coefficient double, std_error double, "
             "p_value double, odds_ratio double, n_obs bigint")


def response_curve(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Recovery on the unscaled decile with an intercept, and the fitted probability
    at each decile beside the observed recovery rate."""
    rows = model_rows(spark, source_dir, cfg)
    # Read by the fit and again for the observed rates.
    design = cut_lineage(L.design_table(rows, [], ["indices_converted"], LABEL))
    fit = L.fit_logit(design, [], ["indices_converted"], LABEL, intercept=True,
                      max_iter=cfg.max_iter, tol=cfg.tol, groups=[()],
                      materialize=False)[()].raise_if_failed()
    b, beta = float(fit.coefficients[0]), float(fit.coefficients[1])
    deciles = local_table(spark, [(d,) for d in cfg.deciles], "decile int")
    observed = (design.groupBy(F.col("indices_converted").cast("int").alias("decile"))
                .agg((F.sum(F.col("_w") * F.col(LABEL)) / F.sum("_w")).alias("observed_rate")))
    return (deciles.join(observed, "decile", "left")
            .select("decile", F.lit(b).alias("intercept"), F.lit(beta).alias("slope"),
                    L.probability(F.lit(beta) * F.col("decile") + F.lit(b)).alias("probability"),
                    "observed_rate"))


def grouped_recovery_models(rows: DataFrame, group_col: str, groups: Sequence[str],
                            cfg: StudyConfig) -> list[tuple]:
    """The nine-predictor no-intercept model fitted per group, all groups in shared passes.

    Predictors are min-max scaled within each group. Returns one tuple per (group,
    predictor) -- or one per group with the error when its model cannot be fitted.
    """
    feats = list(PREDICTORS)
    # Read for the bounds and again by the fit.
    design = cut_lineage(L.design_table(rows, [group_col], feats, LABEL))
    bounds = minmax_bounds(design, feats, [group_col])
    scaled = apply_minmax_grouped(design, feats, bounds, [group_col])
    fits = L.fit_logit(scaled, [group_col], feats, LABEL, max_iter=cfg.max_iter, tol=cfg.tol,
                       groups=[(g,) for g in groups], materialize=False)
    out = []
    for g in groups:
        f = fits[(g,)]
        n = int(round(f.n_obs))
        if f.ok:
            for name, b, se, p in zip(f.names, f.coefficients, f.std_errors, f.p_values):
                out.append((g, name, float(b), float(se), float(p), n, None))
        else:
            out.append((g, None, None, None, None, n, f.error))
    return out


GROUPED_MODEL_COLUMNS = ("predictor string, coefficient double, std_error double, "
                         "p_value double, n_obs bigint, error string")


def segment_recovery_models(spark: SparkSession, source_dir: str,
                            cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The nine-predictor no-intercept model on the whole cohort rows of each symptom,
    all five symptoms fitted together; predictors scaled within each symptom."""
    rows = (cohort_base(spark, source_dir, cfg)
            .where(F.col("indices_converted").isin(*cfg.deciles))
            .withColumn("symptom", symptom_choice(F.col("PrimaryPresentingComplaint")))
            .where(F.col("symptom").isNotNull()))
    symptoms = [s for s in SYMPTOM_CHOICES if s != "All"]
    out = grouped_recovery_models(rows, "symptom", symptoms, cfg)
    return local_table(spark, out, "symptom string, " + GROUPED_MODEL_COLUMNS)


def provider_recovery_models(spark: SparkSession, source_dir: str,
                             cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The nine-predictor no-intercept model fitted on the cohort rows of each listed
    provider, to see whether deprivation and employment effects differ between services.

    Every provider of the study's list gets rows: coefficients with standard errors and
    p-values, or one row naming why its model could not be fitted (for example a
    provider with no cohort rows). Predictors are scaled within each provider.
    """
    rows = (cohort_base(spark, source_dir, cfg)
            .where(F.col("indices_converted").isin(*cfg.deciles)))
    out = grouped_recovery_models(rows, "OrgID_Provider", list(cfg.providers), cfg)
    return local_table(spark, out, "OrgID_Provider string, " + GROUPED_MODEL_COLUMNS)
