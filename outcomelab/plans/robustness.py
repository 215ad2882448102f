"""Jobs that test whether the study's findings hold.

Each fits or counts on a design table of distinct rows with counts, as the models do
(``outcomelab.operators.logit``), extended by what it asks about: the fold, the reading of
the data, the provider or the confounder.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outcomelab.config import DEFAULT, StudyConfig
from outcomelab.functions.recode import STATUS_NOT_STATED
from outcomelab.operators import logit as L
from outcomelab.operators.cohort import LABEL, PREDICTORS, ROW_KEY
from outcomelab.operators.evaluation import area_under_curve
from outcomelab.operators.split import apply_minmax_grouped, apply_minmax_literal, minmax_bounds
from outcomelab.plans.cohort import cohort_base
from outcomelab.plans.models import fit_scaled_model, predictors
from outcomelab.plans.reports import dq_dashboard_providers
from outcomelab.session import cut_lineage, local_table

FOLDS = 5
VARIANTS = {"without_treatment": False, "with_treatment": True}


def _base_rows(spark: SparkSession, source_dir: str, cfg: StudyConfig) -> DataFrame:
    return cohort_base(spark, source_dir, cfg).where(F.col("indices_converted").isin(*cfg.deciles))


def patient_cross_validation(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Both recovery models, each tested on patients that it wasn't trained on.

    A patient's rows share a fold, so repeated rows can't sit in training and test at once. Per
    variant and fold: the confusion cells, the area under the curve, or why the fit failed.
    """
    rows = _base_rows(spark, source_dir, cfg).withColumn("fold", F.pmod("LocalPatientID", F.lit(FOLDS)).cast("int"))
    design = cut_lineage(L.design_table(rows, ["fold"], PREDICTORS, LABEL))
    sizes = {r["fold"]: int(r["n"]) for r in design.groupBy("fold").agg(F.sum("_w").alias("n")).collect()}
    others = F.array_remove(F.sequence(F.lit(0), F.lit(FOLDS - 1)), F.col("fold"))
    training = design.withColumn("fold", F.explode(others))
    out = []
    for variant, with_treatment in VARIANTS.items():
        feats = predictors(with_treatment)
        part = cut_lineage(training.groupBy("fold", *feats, LABEL).agg(F.sum("_w").alias("_w")))
        bounds = minmax_bounds(part, feats, ["fold"])
        fits = L.fit_logit(apply_minmax_grouped(part, feats, bounds, ["fold"]), ["fold"], feats, LABEL,
                           max_iter=cfg.max_iter, tol=cfg.tol, groups=[(f,) for f in range(FOLDS)],
                           materialize=False)
        weights = local_table(spark, [(f, [float(b) for b in fit.coefficients])
                                      for (f,), fit in fits.items() if fit.ok], "fold int, beta array<double>")
        test = apply_minmax_grouped(design.join(weights, "fold"), feats, bounds, ["fold"])
        eta = sum((F.col("beta")[i] * F.col(c) for i, c in enumerate(feats)), F.lit(0.0))
        scored = cut_lineage(test.select("fold", F.col(LABEL).alias("actual"), F.col("_w").alias("weight"),
                                         L.probability(eta).alias("probability")))
        hit = F.col("probability") > 0.5
        cells = [F.sum(F.when((F.col("actual") == actual) & (hit == chosen), F.col("weight")).otherwise(0)).alias(name)
                 for name, actual, chosen in (("tn", 0, False), ("fp", 0, True), ("fn", 1, False), ("tp", 1, True))]
        tested = {r["fold"]: r for r in scored.groupBy("fold").agg(*cells)
                  .join(area_under_curve(scored, "fold"), "fold").collect()}
        for (fold,), fit in fits.items():
            found = tested.get(fold)
            counts = ([int(found[c]) for c in ("tn", "fp", "fn", "tp")] + [found["auc"]] if found
                      else [0, 0, 0, 0, None] if fit.ok else [None] * 5)
            out.append((variant, fold, int(round(fit.n_obs)), sizes.get(fold, 0), *counts, fit.error))
    return local_table(spark, out, "variant string, fold int, n_train bigint, n_test bigint, tn bigint, "
                                   "fp bigint, fn bigint, tp bigint, auc double, error string")


def clustered_errors(fit: L.LogitFit, outer: np.ndarray) -> np.ndarray:
    """Standard errors that allow for dependent rows, from the sum of their scores' products."""
    return np.sqrt(np.diag(fit.covariance @ outer @ fit.covariance))


def score_products(rows: DataFrame, fits: dict[str, L.LogitFit], bounds: dict[str, dict]
                   ) -> dict[str, np.ndarray]:
    """Per scenario: the sum over patients of the outer product of their score vectors.

    A patient's score vector is the sum of (label - probability) x predictors over its rows. It
    is summed by partial aggregation, so a patient with many rows is one vector per task.
    """
    names = list(PREDICTORS)
    parts = None
    for scenario, fit in fits.items():
        own = apply_minmax_literal(rows.filter(F.col("scenario") == scenario), names, bounds[scenario])
        rest = F.col(LABEL) - L.probability(L.linear_predictor(fit.names, fit.coefficients))
        own = own.select("scenario", "LocalPatientID", *[(rest * F.col(c)).alias(f"u{i}") for i, c in enumerate(names)])
        parts = own if parts is None else parts.unionByName(own)
    if parts is None:
        return {}
    each = range(len(names))
    summed = parts.groupBy("scenario", "LocalPatientID").agg(*[F.sum(f"u{i}").alias(f"u{i}") for i in each])
    products = summed.groupBy("scenario").agg(
        F.array(*[F.sum(F.col(f"u{i}") * F.col(f"u{j}")) for i in each for j in each]).alias("b"))
    return {r["scenario"]: np.array(r["b"]).reshape(len(names), -1) for r in products.collect()}


def scenario_rows(base: DataFrame) -> DataFrame:
    """The study's rows under each reading of the data, told apart by ``scenario``."""
    columns = ["LocalPatientID", LABEL, *PREDICTORS]
    newest = F.max_by(F.struct(*columns), F.struct("ReportingPeriodEndDate", *ROW_KEY)).alias("newest")
    readings = {
        "as_study": base.select(*columns),
        "one_row_per_referral": base.groupBy("ReferralID").agg(newest).select("newest.*"),
        "known_employment": base.filter(~F.col("EmployStatus").contains(STATUS_NOT_STATED)).select(*columns)}
    out = None
    for scenario, rows in readings.items():
        rows = rows.withColumn("scenario", F.lit(scenario))
        out = rows if out is None else out.unionByName(rows)
    return out


SCENARIOS = ("as_study", "one_row_per_referral", "known_employment")


def assumption_sensitivity(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The recovery model refitted under other readings of the data.

    Shows whether repeated rows or assumed employment drive the findings. Beside the usual
    standard errors stand those that allow for several rows of the same patient.
    """
    base = cut_lineage(_base_rows(spark, source_dir, cfg).select(
        "LocalPatientID", "ReferralID", "ReportingPeriodEndDate", *ROW_KEY, "EmployStatus", LABEL, *PREDICTORS))
    names = list(PREDICTORS)
    rows = scenario_rows(base)
    design = cut_lineage(L.design_table(rows, ["scenario"], names, LABEL))
    limits = minmax_bounds(design, names, ["scenario"])
    fits = L.fit_logit(apply_minmax_grouped(design, names, limits, ["scenario"]), ["scenario"], names, LABEL,
                       max_iter=cfg.max_iter, tol=cfg.tol, groups=[(s,) for s in SCENARIOS], materialize=False)
    bounds = {r["scenario"]: {c: (r[f"_min_{c}"], r[f"_max_{c}"]) for c in names} for r in limits.collect()}
    outer = score_products(rows, {s: fit for (s,), fit in fits.items() if fit.ok}, bounds)
    out = []
    for (scenario,), fit in fits.items():
        n = int(round(fit.n_obs))
        if fit.ok:
            out += [(scenario, name, n, float(b), float(se), float(own), None) for name, b, se, own in zip(
                fit.names, fit.coefficients, fit.std_errors, clustered_errors(fit, outer[scenario]))]
        else:
            out.append((scenario, None, n, None, None, None, fit.error))
    return local_table(spark, out, "scenario string, predictor string, n_obs bigint, coefficient double, "
                                   "std_error double, patient_std_error double, error string")


def provider_expected_recovery(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Each provider's recoveries against those expected from its patients (indirect standardisation).

    One model over all providers gives the expected number from deprivation and employment;
    sessions and waits are left out, since they are the provider's own doing.
    """
    feats = predictors(include_treatment_factors=False)
    design = cut_lineage(L.design_table(_base_rows(spark, source_dir, cfg), ["OrgID_Provider"], feats, LABEL))
    model = fit_scaled_model(design, feats, cfg, intercept=True, design=design)
    p, w = F.col("probability"), F.col("_w")
    return (model.score(design).groupBy("OrgID_Provider")
            .agg(F.sum(w).cast("bigint").alias("rows"), F.sum(w * F.col(LABEL)).cast("bigint").alias("recovered"),
                 F.sum(w * p).alias("expected"), F.sum(w * p * (1 - p)).alias("variance"))
            .withColumn("ratio", F.col("recovered") / F.col("expected"))
            .withColumn("z", (F.col("recovered") - F.col("expected")) / F.sqrt("variance")).drop("variance"))


def complete_provider_study(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Both recovery models over the providers whose own returns show complete employment data.

    The list follows from the data-quality returns on every run and takes the place of the
    fixed one, so a provider whose returns become too sparse drops out.
    """
    complete = [r["OrgID_Provider"] for r in dq_dashboard_providers(spark, source_dir).collect()]
    if not complete:
        raise L.ModelFitError("no provider has complete enough employment data in its returns")
    rows = _base_rows(spark, source_dir, cfg.with_(providers=tuple(sorted(complete))))
    design = cut_lineage(L.design_table(rows, ["OrgID_Provider"], PREDICTORS, LABEL))
    providers = design.select("OrgID_Provider").distinct().count()
    out = []
    for variant, with_treatment in VARIANTS.items():
        fit = fit_scaled_model(design, predictors(with_treatment), cfg, design=design).fit
        out += [(variant, name, float(b), float(se), int(round(fit.n_obs)), providers)
                for name, b, se in zip(fit.names, fit.coefficients, fit.std_errors)]
    return local_table(spark, out, "variant string, predictor string, coefficient double, std_error double, "
                                   "n_obs bigint, providers bigint")


FACTORS = tuple(p for p in PREDICTORS if p != "indices_converted")
CONFOUNDERS = ("age_groups", "gender_groups", "Ethnicity", "PrimaryPresentingComplaint", "indices_converted",
               "OrgID_Provider")


def confounder_screen(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Each factor's odds ratio of recovery, crude and within the groups of each confounder.

    The adjusted ratio is that of Mantel and Haenszel. A factor whose two ratios differ much owes
    part of its link with recovery to the confounder. All strata are counted in one pass.
    """
    strata = F.array(*[F.struct(F.lit(c).alias("confounder"), F.col(c).cast("string").alias("stratum"))
                       for c in CONFOUNDERS])
    rows = cohort_base(spark, source_dir, cfg).select(F.inline(strata), LABEL, *FACTORS)
    cells = {"a": (1, 1), "b": (1, 0), "c": (0, 1), "d": (0, 0)}
    counts = [F.struct(F.lit(factor).alias("factor"), *[
        F.count_if((F.col(factor) == on) & (F.col(LABEL) == recovered)).cast("double").alias(name)
        for name, (on, recovered) in cells.items()]) for factor in FACTORS]
    a, b, c, d = map(F.col, cells)
    n = a + b + c + d
    found = (rows.groupBy("confounder", "stratum").agg(F.array(*counts).alias("counts"))
             .select("confounder", F.inline("counts")).groupBy("factor", "confounder")
             .agg(F.count("*").alias("strata"),
                  F.try_divide(F.sum(a) * F.sum(d), F.sum(b) * F.sum(c)).alias("crude_odds_ratio"),
                  F.try_divide(F.sum(a * d / n), F.sum(b * c / n)).alias("adjusted_odds_ratio")))
    every = local_table(spark, [(f, c) for f in FACTORS for c in CONFOUNDERS], "factor string, confounder string")
    return every.join(found, ["factor", "confounder"], "left").fillna(0, ["strata"])
