"""Cohort construction: the three-table join, cohort filters and derived columns.

Join shape. Referrals are left-joined to the patient index on patient id, and the
index rows to employment rows on the *index's* patient id. Because the employment
condition uses the index key, the same rows come out of
``referrals LEFT JOIN (index LEFT JOIN employment)``. Building the patient side first
keeps the largest table to a single shuffle, and the patient side arrives already
hash-partitioned on the join key, so the second join adds no exchange on that side.
Left joins keep every referral row; a NULL patient id matches nothing. The join key is
skewed: one placeholder id carries many referrals. Ids with more rows than a shuffle
partition should hold are dealt over several partitions by a salt (``hot_patients``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outcomelab.config import StudyConfig
from outcomelab.functions import flags as FL
from outcomelab.functions import recode as R
from outcomelab.sources.tables import Sources

ROW_KEY = ("referral_record", "index_record", "employment_id")

REFERRAL_COLUMNS = (
    "ReferralID", "ReportingPeriodEndDate", "ServDischDate", "ReferralRequestReceivedDate",
    "TherapySession_FirstDate", "CompletedTreatment_Flag", "Caseness_Flag", "Recovery_Flag",
    "PrimaryPresentingComplaint", "CareContact_Count",
)
INDEX_COLUMNS = ("OrgID_Provider", "IndicesOfDeprivationDecile", "Age_RP_StartDate",
                 "Gender", "EthnicCategory")
EMPLOYMENT_COLUMNS = ("EmployStatus", "WeekHoursWorked", "JSAInd", "UCInd",
                      "BenefitRecInd", "SSPInd", "SelfEmployInd")

PREDICTORS = (
    "indices_converted", "binary_full_time_employment_status", "binary_unemployment_status",
    "binary_benefits_status", "binary_job_seeker_allowance_status",
    "binary_selfemployment_status", "binary_sickpay_status",
    "six_or_more_treatment_sessions", "six_week_wait",
)
TREATMENT_FACTORS = ("six_or_more_treatment_sessions", "six_week_wait")
LABEL = "binary_recovery"
FEATURE_COLUMNS = ROW_KEY + (LABEL,) + PREDICTORS

INDICATOR_COLUMNS = (
    "binary_recovery", "binary_full_time_employment_status", "binary_unemployment_status",
    "binary_benefits_status", "binary_job_seeker_allowance_status",
    "binary_selfemployment_status", "binary_sickpay_status", "binary_partime_status",
    "six_or_more_treatment_sessions", "six_week_wait",
)


def patient_side(index: DataFrame, employment: DataFrame) -> DataFrame:
    """Index rows left-joined to employment rows of the same patient."""
    i = index.select(F.col("LocalPatientID").alias("_patient"),
                     F.col("RecordNumber").alias("index_record"), *INDEX_COLUMNS)
    e = employment.select(F.col("LocalPatientID").alias("_emp_patient"),
                          F.col("EmploymentID").alias("employment_id"), *EMPLOYMENT_COLUMNS)
    return i.join(e, i["_patient"] == e["_emp_patient"], "left").drop("_emp_patient")


def join_referrals(referrals: DataFrame, patients: DataFrame) -> DataFrame:
    """Referral rows left-joined to the patient side; every fan-out row is kept."""
    r = referrals.select(F.col("RecordNumber").alias("referral_record"),
                         "LocalPatientID", *REFERRAL_COLUMNS)
    return (r.join(patients, r["LocalPatientID"] == patients["_patient"], "left")
            .drop("_patient"))


def hot_patients(referrals: DataFrame, partitions: int) -> list[int]:
    """Patient ids with more than one in ``partitions`` of all referral rows.

    There are always fewer of them than partitions. Only the id column is read.
    """
    total = referrals.count()
    counts = referrals.where("LocalPatientID IS NOT NULL").groupBy("LocalPatientID").count()
    return [r["LocalPatientID"] for r in
            counts.where(F.col("count") * partitions > total).collect()]


def cohort_join(src: Sources) -> DataFrame:
    """All joined rows with the three row ids and every source column.

    A hot patient's referral rows are spread over as many salts as there are shuffle
    partitions, and that patient's index and employment rows are repeated once per salt.
    """
    partitions = int(src.referrals.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    patients = patient_side(src.index, src.employment)
    hot = hot_patients(src.referrals, partitions)
    if not hot:
        return join_referrals(src.referrals, patients)
    salt = F.pmod(F.xxhash64("referral_record", "ReferralID", "ReportingPeriodEndDate"),
                  F.lit(partitions))
    referrals = src.referrals.select(F.col("RecordNumber").alias("referral_record"),
                                     "LocalPatientID", *REFERRAL_COLUMNS)
    referrals = referrals.withColumn("_salt", F.when(
        F.col("LocalPatientID").isin(hot) | F.col("LocalPatientID").isNull(), salt).otherwise(0))
    salts = F.when(F.col("_patient").isin(hot), F.sequence(F.lit(0), F.lit(partitions - 1)))
    patients = patients.withColumn("_own_salt", F.explode(F.coalesce(salts, F.array(F.lit(0)))))
    return referrals.join(
        patients, (F.col("LocalPatientID") == F.col("_patient"))
        & (F.col("_salt") == F.col("_own_salt")), "left").drop("_patient", "_salt", "_own_salt")


# --- cohort filters --------------------------------------------------------------

def discharged_between(cfg: StudyConfig) -> Column:
    return F.col("ServDischDate").between(F.to_date(F.lit(cfg.discharge_start)),
                                          F.to_date(F.lit(cfg.discharge_end)))


def completed_caseness() -> Column:
    return F.col("CompletedTreatment_Flag") & F.col("Caseness_Flag")


def listed_provider(cfg: StudyConfig) -> Column:
    return F.col("OrgID_Provider").isin(*cfg.providers)


def known_decile() -> Column:
    return F.col("IndicesOfDeprivationDecile").isNotNull()


def cohort_rule_stages(cfg: StudyConfig) -> list[tuple[str, Column]]:
    """The cohort rules in order; each stage applies all rules up to it."""
    return [
        ("discharged_2021", discharged_between(cfg)),
        ("completed_caseness", completed_caseness()),
        ("listed_providers", listed_provider(cfg)),
        ("cohort", known_decile()),
    ]


def cohort_filter(joined: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Keep cohort rows. NULL in a tested column drops the row; repeats are kept."""
    cond = None
    for _, rule in cohort_rule_stages(cfg):
        cond = rule if cond is None else cond & rule
    return joined.where(cond)


# Which side of the join each cohort rule reads; referral rules come first.
RULE_SIDES = {"discharged_2021": "referral", "completed_caseness": "referral",
              "listed_providers": "patient", "cohort": "patient"}


def funnel_counts(src: Sources, cfg: StudyConfig, by: str | None = None) -> DataFrame:
    """Joined rows, rows left after each cohort rule, and recovered cohort rows --
    counted without forming the joined rows.

    A referral row stands for as many joined rows as its patient has patient-side rows
    (index records x max(1, employment records)), or one without an index record. So
    referrals are counted per (patient, referral rules met, recovered), index records per
    (patient, patient rules met[, ``by``]) and employment records per patient; only these
    count tables are joined, and every stage is a sum of products. Partial aggregation
    collapses a hot patient id (one placeholder id carries many referrals) before any
    shuffle. ``by`` is an index column to count per (NULL without an index record).
    """
    stages = cohort_rule_stages(cfg)
    sides = [RULE_SIDES[name] for name, _ in stages]
    assert sides == sorted(sides, key=lambda side: side != "referral"), "referral rules first"
    pid = "LocalPatientID"

    def cumulative(side: str) -> list[tuple[str, Column]]:
        out, cond = [], None
        for name, rule in stages:
            if RULE_SIDES[name] != side:
                continue
            cond = rule if cond is None else cond & rule
            out.append((name, F.coalesce(cond, F.lit(False))))
        return out

    ref_stages, pat_stages = cumulative("referral"), cumulative("patient")
    ref = (src.referrals.groupBy(
        F.col(pid).alias("_pid"), *[rule.alias(f"_r_{name}") for name, rule in ref_stages],
        F.coalesce(F.col("Recovery_Flag"), F.lit(False)).alias("_recovered"))
        .agg(F.count(F.lit(1)).alias("_n_ref")))
    idx = (src.index.groupBy(
        F.col(pid).alias("_pid"), *([F.col(by)] if by else []),
        *[rule.alias(f"_p_{name}") for name, rule in pat_stages])
        .agg(F.count(F.lit(1)).alias("_n_idx")))
    emp = src.employment.groupBy(F.col(pid).alias("_pid")).agg(F.count(F.lit(1)).alias("_n_emp"))
    patients = (idx.join(emp, "_pid", "left")
                .withColumn("_n_pat", F.col("_n_idx") * F.coalesce(F.col("_n_emp"), F.lit(1))))
    rows = (ref.join(patients, "_pid", "left")
            .withColumn("_w", F.col("_n_ref") * F.coalesce(F.col("_n_pat"), F.lit(1))))
    last_ref = F.col(f"_r_{ref_stages[-1][0]}")
    measures = {"joined": F.col("_w")}
    for name, _ in ref_stages:
        measures[name] = F.when(F.col(f"_r_{name}"), F.col("_w"))
    for name, _ in pat_stages:
        measures[name] = F.when(last_ref & F.coalesce(F.col(f"_p_{name}"), F.lit(False)),
                                F.col("_w"))
    last = list(measures)[-1]
    measures["recovered"] = F.when(F.col("_recovered"), measures[last])
    aggs = [F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(n) for n, m in measures.items()]
    return rows.groupBy(*([by] if by else [])).agg(*aggs)


# --- derived columns -------------------------------------------------------------

def with_waiting(df: DataFrame) -> DataFrame:
    days = R.days_between(F.col("ReferralRequestReceivedDate"), F.col("TherapySession_FirstDate"))
    return df.withColumns({
        "referral_null": F.col("ReferralRequestReceivedDate").isNull(),
        "treatment_null": F.col("TherapySession_FirstDate").isNull(),
        "days_passed": days,
        "six_week_wait": FL.six_week_wait(days),
    })


def with_demographics(df: DataFrame, cfg: StudyConfig) -> DataFrame:
    return df.withColumns({
        "Ethnicity": R.ethnicity_group(F.col("EthnicCategory")),
        "gender_groups": R.gender_group(F.col("Gender")),
        "age_groups": R.age_band(F.col("Age_RP_StartDate"), cfg.age_gap_at_18),
    })


def with_employment_codes(df: DataFrame) -> DataFrame:
    """Hours are cleaned from the raw status, before a missing status is filled."""
    return df.withColumns({
        "WeekHoursWorkedCleaned": R.clean_week_hours(F.col("WeekHoursWorked"),
                                                     F.col("EmployStatus")),
        "EmployStatusNoNulls": R.status_no_nulls(F.col("EmployStatus")),
    })


def with_indicators(df: DataFrame) -> DataFrame:
    """The nine model indicators plus part time; needs the employment codes and wait."""
    status, hours = F.col("EmployStatusNoNulls"), F.col("WeekHoursWorkedCleaned")
    return df.withColumns({
        "binary_recovery": FL.recovery(F.col("Recovery_Flag")),
        "indices_converted": R.decile_to_int(F.col("IndicesOfDeprivationDecile")),
        "binary_full_time_employment_status": FL.full_time(status, hours),
        "binary_unemployment_status": FL.unemployed(status, hours),
        "binary_benefits_status": FL.benefits(F.col("BenefitRecInd"), F.col("UCInd")),
        "binary_job_seeker_allowance_status": FL.job_seeker(F.col("JSAInd")),
        "binary_selfemployment_status": FL.self_employed(F.col("SelfEmployInd")),
        "binary_sickpay_status": FL.sick_pay(F.col("SSPInd"), status),
        "binary_partime_status": FL.part_time(hours),
        "six_or_more_treatment_sessions": FL.six_sessions(F.col("CareContact_Count")),
    })


def enrich(cohort: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Every derived column of the study on top of the joined cohort rows."""
    return (cohort.transform(with_waiting)
            .transform(lambda d: with_demographics(d, cfg))
            .transform(with_employment_codes)
            .transform(with_indicators))


def cohort_rows(src: Sources, cfg: StudyConfig) -> DataFrame:
    """Cohort rows with every source and derived column (one lazy plan)."""
    return enrich(cohort_filter(cohort_join(src), cfg), cfg)


def features(enriched: DataFrame) -> DataFrame:
    """The model feature table: row ids, label, decile and eight 0/1 predictors."""
    return enriched.select(*FEATURE_COLUMNS)
