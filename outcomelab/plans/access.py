"""Jobs about access to therapy and its outcomes over all referrals, not only the study's cohort.

They read each referral's current version and each patient's latest records
(``outcomelab.operators.versions``).
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outcomelab.config import DEFAULT, StudyConfig
from outcomelab.functions import recode as R
from outcomelab.operators import cohort as C
from outcomelab.operators import logit as L
from outcomelab.operators.versions import (current_versions, join_people, latest_index_records,
                                           people)
from outcomelab.plans.models import cohort_model
from outcomelab.session import cut_lineage, local_table
from outcomelab.sources import schemas as S
from outcomelab.sources.tables import load_sources, read_source, save_table, store_database

OUTCOMES = ("started", "within_six_weeks", "completed")
# Group columns, each with the group that the others are compared with.
BASE_GROUPS = {"age_groups": "30-50", "gender_groups": "Male", "Ethnicity": "White"}
CHARACTERISTICS = tuple(p for p in C.PREDICTORS if p not in C.TREATMENT_FACTORS)


def with_characteristics(patients: DataFrame, cfg: StudyConfig) -> DataFrame:
    """The decile, employment flags and demographic groups of each patient."""
    # What a referral adds to the indicators isn't known here and isn't used.
    of_referral = {"Recovery_Flag": F.lit(None).cast("boolean"), "CareContact_Count": F.lit(None).cast("int")}
    rows = C.with_indicators(C.with_employment_codes(patients.withColumns(of_referral)))
    return C.with_demographics(rows, cfg).select(
        "LocalPatientID", "OrgID_Provider", *CHARACTERISTICS, *BASE_GROUPS)


def access_models(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Which characteristics go with starting therapy, starting it in time and completing it.

    One logistic regression per outcome over all closed referrals gives each characteristic's odds
    ratio adjusted for the others; groups are compared with men, ages 30 to 50 and White. An
    outcome whose model has no unique solution has one row that names the cause.
    """
    src = load_sources(spark, source_dir)
    referrals = C.with_waiting(current_versions(
        src.referrals, "LocalPatientID", "ReferralRequestReceivedDate", "TherapySession_FirstDate",
        "ServDischDate", "CompletedTreatment_Flag").filter("ServDischDate IS NOT NULL"))
    met = (F.col("TherapySession_FirstDate").isNotNull(), F.col("six_week_wait") == 1,
           F.coalesce("CompletedTreatment_Flag", F.lit(False)))
    # Counted per patient first, so that a patient with very many referrals is a few rows.
    counted = referrals.groupBy("LocalPatientID", *[c.cast("int").alias(o) for o, c in zip(OUTCOMES, met)]).agg(
        F.count("*").alias("n"))
    patients = with_characteristics(people(src.index, src.employment), cfg)
    cells = cut_lineage(
        counted.join(patients.filter(F.col("indices_converted").isin(*cfg.deciles)), "LocalPatientID")
        .groupBy(*OUTCOMES, *CHARACTERISTICS, *BASE_GROUPS).agg(F.sum("n").cast("double").alias("_w")))
    present = cells.agg(*[F.sort_array(F.collect_set(c)).alias(c) for c in BASE_GROUPS]).first()
    groups = {f"{column}={group}": F.when(F.col(column) == group, 1).otherwise(0)
              for column, base in BASE_GROUPS.items() for group in present[column] if group != base}
    terms = [*CHARACTERISTICS, *groups]
    each = F.array(*[F.struct(F.lit(o).alias("outcome"), F.col(o).alias("met")) for o in OUTCOMES])
    design = (cells.withColumns(groups).select(F.inline(each), *terms, "_w")
              .groupBy("outcome", *terms, "met").agg(F.sum("_w").alias("_w")))
    fits = L.fit_logit(design, ["outcome"], terms, "met", intercept=True, max_iter=cfg.max_iter, tol=cfg.tol,
                       groups=[(o,) for o in OUTCOMES])
    out = []
    for (outcome,), fit in fits.items():
        n = int(round(fit.n_obs))
        if fit.ok:
            out += [(outcome, name, n, math.exp(b), float(se), None)
                    for name, b, se in zip(fit.names, fit.coefficients, fit.std_errors) if name != L.INTERCEPT]
        else:
            out.append((outcome, None, n, None, None, fit.error))
    return local_table(spark, out, "outcome string, term string, n_obs bigint, odds_ratio double, "
                                   "std_error double, error string")


def open_referral_forecast(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Probability of recovery for people at caseness who are still in care.

    The model is learned from completed treatments and knows deprivation and employment alone,
    since sessions and waits aren't final yet. Without a patient record or a decile from 1 to 10
    the probability is NULL. Patients are scored, not referrals.
    """
    src = load_sources(spark, source_dir)
    model = cohort_model(spark, source_dir, cfg, include_treatment_factors=False)
    patients = with_characteristics(people(src.index, src.employment), cfg)
    known = F.col("indices_converted").isin(*cfg.deciles)
    scored = (model.score(patients.withColumn("known", known))
              .select("LocalPatientID", "OrgID_Provider", F.when(F.col("known"), F.col("probability"))
                      .alias("probability")))
    still_open = (current_versions(src.referrals, "LocalPatientID", "ServDischDate", "Caseness_Flag")
                  .filter("ServDischDate IS NULL AND Caseness_Flag").select("ReferralID", "LocalPatientID"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return join_people(still_open, scored, C.hot_patients(src.referrals, partitions), "ReferralID").select(
        "ReferralID", "LocalPatientID", "OrgID_Provider", "probability")


#: Counts from 1 up to this one are hidden; the others are rounded to a multiple of ``ROUNDED_TO``.
HIDDEN_TO, ROUNDED_TO = 4, 5
PUBLISHED_BY = ("provider", "deprivation", "gender", "age", "ethnicity")
ALL = "All"


def publishable_outcomes(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT,
                         table: str | None = None) -> DataFrame:
    """Outcomes of completed treatments for every combination of provider and patient group.

    Small counts are hidden and the others rounded, so that no patient can be made out. The
    figures are stored as ``table`` (by default under a new name) and read back; exact counts are
    never stored.
    """
    treated = C.with_waiting(current_versions(
        read_source(spark, source_dir, S.REFERRALS), "LocalPatientID", "ReferralRequestReceivedDate",
        "TherapySession_FirstDate", "ServDischDate", "CompletedTreatment_Flag", "Caseness_Flag", "Recovery_Flag")
        .filter(C.completed_caseness() & C.discharged_between(cfg)))
    counted = treated.groupBy("LocalPatientID").agg(
        F.count("*").alias("referrals"), F.count_if(F.col("six_week_wait") == 1).alias("within_six_weeks"),
        F.count_if("Recovery_Flag").alias("recovered"))
    patients = C.with_demographics(latest_index_records(
        read_source(spark, source_dir, S.PATIENT_INDEX), *C.INDEX_COLUMNS), cfg)
    groups = {"provider": F.col("OrgID_Provider"), "gender": F.col("gender_groups"), "age": F.col("age_groups"),
              "ethnicity": F.col("Ethnicity"),
              "deprivation": R.decile_to_int(F.col("IndicesOfDeprivationDecile")).cast("string")}
    measures = ("referrals", "within_six_weeks", "recovered")
    sums = [F.sum(m).alias(m) for m in measures]
    cells = (counted.join(patients, "LocalPatientID", "left")
             .groupBy(*[F.coalesce(groups[name], F.lit(R.NOT_KNOWN)).alias(name) for name in PUBLISHED_BY]).agg(*sums))

    def shown(name: str):
        n = F.col(name)
        rounded = F.floor((n + ROUNDED_TO // 2) / ROUNDED_TO) * ROUNDED_TO
        return F.when(~n.between(1, HIDDEN_TO), rounded).cast("bigint").alias(name)

    figures = (cells.cube(*PUBLISHED_BY).agg(*sums)
               .select(*[F.coalesce(name, F.lit(ALL)).alias(name) for name in PUBLISHED_BY], *map(shown, measures))
               .withColumn("recovery_rate", F.try_divide("recovered", "referrals")))
    return save_table(figures, table or f"{store_database(spark)}.outcomes_{uuid.uuid4().hex[:12]}")
