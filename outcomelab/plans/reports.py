"""Descriptive reports over the cohort and the source tables.

All are single aggregations with map-side partial aggregation, so a provider or key
holding a large share of rows costs no more than any other. Where a report needs every
segment, cells are counted first and only the small count table is expanded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outcomelab.config import DEFAULT, StudyConfig
from outcomelab.functions import recode as R
from outcomelab.operators import cohort as C
from outcomelab.operators.segments import (ALL, SEGMENT_COLS, Segment, all_segments,
                                           own_choices, segment_filter as filter_segment)
from outcomelab.plans.cohort import cohort_base, feature_table
from outcomelab.sources import schemas as S
from outcomelab.sources.tables import load_sources, read_source
from outcomelab.session import local_table


def _rate(num: str, den: str):
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


def recovery_by_demographic_group(spark: SparkSession, source_dir: str,
                                  cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Rows and recovery rate for every group of each segment dimension, in one pass.

    Each row is expanded into its four (dimension, group) pairs -- a fixed fan-out --
    and counted with one aggregation. Symptom groups are the stored complaint texts.
    """
    rows = cohort_base(spark, source_dir, cfg)
    pairs = F.array(
        F.struct(F.lit("gender").alias("dimension"), F.col("gender_groups").alias("grp")),
        F.struct(F.lit("age").alias("dimension"), F.col("age_groups").alias("grp")),
        F.struct(F.lit("ethnicity").alias("dimension"), F.col("Ethnicity").alias("grp")),
        F.struct(F.lit("symptom").alias("dimension"),
                 F.col("PrimaryPresentingComplaint").alias("grp")))
    return (rows.select(F.explode(pairs).alias("p"), "binary_recovery")
            .groupBy(F.col("p.dimension").alias("dimension"), F.col("p.grp").alias("grp"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("binary_recovery").cast("bigint").alias("recovered"))
            .withColumn("recovery_rate", _rate("recovered", "rows")))


EMPLOYMENT_FLAGS = (
    "binary_full_time_employment_status", "binary_unemployment_status",
    "binary_benefits_status", "binary_job_seeker_allowance_status",
    "binary_selfemployment_status", "binary_sickpay_status", "binary_partime_status",
)


def employment_profile_by_decile(spark: SparkSession, source_dir: str,
                                 cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per decile 1-10, the share of cohort rows carrying each employment indicator."""
    rows = cohort_base(spark, source_dir, cfg).where(F.col("indices_converted").isin(*cfg.deciles))
    wide = rows.groupBy(F.col("indices_converted").alias("decile")).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(f).cast("bigint").alias(f) for f in EMPLOYMENT_FLAGS])
    args = ", ".join(f"'{f}', `{f}`" for f in EMPLOYMENT_FLAGS)
    return (wide.selectExpr("decile", "rows", f"stack({len(EMPLOYMENT_FLAGS)}, {args}) AS (flag, flagged)")
            .select("decile", "flag", F.col("rows").cast("bigint"), F.col("flagged").cast("bigint"),
                    _rate("flagged", "rows").alias("share")))


def waiting_days_distribution(spark: SparkSession, source_dir: str,
                              cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Cohort rows per whole week of wait (floor of days / 7), with recovery rate."""
    rows = cohort_base(spark, source_dir, cfg)
    return (rows.groupBy(F.floor(F.col("days_passed") / 7).cast("int").alias("week"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("binary_recovery").cast("bigint").alias("recovered"))
            .withColumn("recovery_rate", _rate("recovered", "rows")))


def wait_band(days_passed: Column) -> Column:
    """Waiting band in whole weeks (floor of days / 7): 0-2 (a negative wait included),
    3-6, 7-18, over 18, or unknown when either date is missing."""
    weeks = F.floor(days_passed / 7)
    return (F.when(days_passed.isNull(), F.lit("unknown"))
            .when(weeks <= 2, F.lit("0-2"))
            .when(weeks <= 6, F.lit("3-6"))
            .when(weeks <= 18, F.lit("7-18"))
            .otherwise(F.lit("over 18")))


def recovery_by_wait_band(spark: SparkSession, source_dir: str,
                          cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Cohort rows, recoveries and recovery rate per waiting band and deprivation decile.

    Crossing the wait with the decile separates the effect of waiting from that of
    deprivation (more deprived areas may also wait longer). The decile is
    ``indices_converted`` as it is, NULL or out of range included.
    """
    rows = cohort_base(spark, source_dir, cfg)
    return (rows.groupBy(wait_band(F.col("days_passed")).alias("wait_band"),
                         F.col("indices_converted").alias("decile"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("binary_recovery").cast("bigint").alias("recovered"))
            .withColumn("recovery_rate", _rate("recovered", "rows")))


def recovery_by_referral_month(spark: SparkSession, source_dir: str,
                               cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Cohort rows, recoveries and recovery rate per provider and referral month.

    The batch counterpart of the running stream counts, to compare services over time.
    The month is that of the referral date; rows without one form a NULL month.
    """
    rows = cohort_base(spark, source_dir, cfg)
    return (rows.groupBy("OrgID_Provider",
                         F.trunc("ReferralRequestReceivedDate", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("binary_recovery").cast("bigint").alias("recovered"))
            .withColumn("recovery_rate", _rate("recovered", "rows")))


def provider_outcomes(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per provider: cohort size, recovery, six-week target, lower-median wait, sessions.

    The lower median is ``percentile_disc(0.5)``, whose buffer is a map of distinct wait
    values, so it aggregates partially like a count.
    """
    rows = cohort_base(spark, source_dir, cfg)
    return (rows.groupBy("OrgID_Provider").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("binary_recovery").cast("bigint").alias("recovered"),
        F.sum("six_week_wait").cast("bigint").alias("within_six_weeks"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY days_passed)").alias("median_wait"),
        F.avg("CareContact_Count").alias("mean_sessions"))
        .select("OrgID_Provider", "rows", "recovered",
                _rate("recovered", "rows").alias("recovery_rate"), "within_six_weeks",
                _rate("within_six_weeks", "rows").alias("six_week_rate"),
                F.col("median_wait").cast("int").alias("median_wait"), "mean_sessions"))


def provider_completeness(spark: SparkSession, source_dir: str, threshold: float = 0.85) -> DataFrame:
    """Providers whose employment status is filled for at least ``threshold`` of their
    patient records (index rows left-joined to employment rows).

    Employment records are counted per patient first (all, and those with a status), and
    index records per (patient, provider); the joined rows are never formed, so a patient
    with very many employment records is one row before any shuffle.
    """
    src = load_sources(spark, source_dir)
    pid = "LocalPatientID"
    emp = src.employment.groupBy(pid).agg(F.count(F.lit(1)).alias("_n_emp"),
                                          F.count("EmployStatus").alias("_n_filled"))
    idx = (src.index.where(F.col("OrgID_Provider").isNotNull())
           .groupBy(pid, "OrgID_Provider").agg(F.count(F.lit(1)).alias("_n_idx")))
    counts = idx.join(emp, pid, "left")
    return (counts.groupBy("OrgID_Provider").agg(
        F.sum(F.col("_n_idx") * F.greatest(F.coalesce(F.col("_n_emp"), F.lit(0)), F.lit(1)))
        .cast("bigint").alias("rows"),
        F.sum(F.col("_n_idx") * F.coalesce(F.col("_n_filled"), F.lit(0)))
        .cast("bigint").alias("filled"))
        .withColumn("completeness", _rate("filled", "rows"))
        .where(F.col("completeness") >= F.lit(threshold)))


def complete_providers(spark: SparkSession, source_dir: str, threshold: float = 0.85,
                       cfg: StudyConfig = DEFAULT) -> StudyConfig:
    """Study settings whose provider list is that of ``provider_completeness``.

    Only the provider codes, one per organisation, come to the Spark driver.
    """
    rows = provider_completeness(spark, source_dir, threshold).select("OrgID_Provider").collect()
    return cfg.with_(providers=tuple(sorted(r["OrgID_Provider"] for r in rows)))


def dq_dashboard_providers(spark: SparkSession, source_dir: str, year: int = 2021,
                           threshold: float = 0.85) -> DataFrame:
    """Providers with at least ``threshold`` valid employment status over a year of their
    monthly data-quality returns; a resent return replaces the earlier one."""
    dq = read_source(spark, source_dir, S.DQ_RETURNS)
    months = (dq.where(F.year("ReportingPeriodEndDate") == year)
              .groupBy("OrgID_Provider", "ReportingPeriodEndDate")
              .agg(F.max_by(F.struct(F.col("records.patients").alias("patients"),
                                     F.col("employment.status_valid").alias("valid")),
                            F.col("submitted_at")).alias("r")))
    return (months.groupBy("OrgID_Provider").agg(
        F.count(F.lit(1)).alias("months"),
        F.coalesce(F.sum("r.patients"), F.lit(0)).cast("bigint").alias("patients"),
        F.coalesce(F.sum(F.coalesce(F.col("r.valid"), F.lit(0))), F.lit(0)).cast("bigint").alias("valid"))
        .withColumn("completeness", _rate("valid", "patients"))
        .where(F.col("completeness") >= F.lit(threshold)))


def approx_wait_quantiles(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT,
                          accuracy: int = 1000) -> DataFrame:
    """Quartiles and 90th percentile of known waits per provider (rank error 1/accuracy)."""
    rows = cohort_base(spark, source_dir, cfg).where(F.col("days_passed").isNotNull())
    q = F.percentile_approx("days_passed", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (rows.groupBy("OrgID_Provider")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("OrgID_Provider", "n",
                    *[F.col("q")[i].cast("int").alias(n) for i, n in
                      enumerate(("p25", "p50", "p75", "p90"))]))


def approx_distinct_patients(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Referral rows and an HyperLogLog++ estimate of distinct patients per provider,
    over referrals inner-joined to the patient index.

    Referrals are first counted per patient, so a patient id carrying many referrals
    (the placeholder id) is one row before any shuffle; the join is between that count
    table and index records counted per (patient, provider). The joined row count is a
    sum of products, and the sketch sees the same patient ids as over the joined rows.
    """
    src = load_sources(spark, source_dir)
    pid = "LocalPatientID"
    ref = src.referrals.groupBy(pid).agg(F.count(F.lit(1)).alias("_n_ref"))
    idx = src.index.groupBy(pid, "OrgID_Provider").agg(F.count(F.lit(1)).alias("_n_idx"))
    return ref.join(idx, pid, "inner").groupBy("OrgID_Provider").agg(
        F.sum(F.col("_n_ref") * F.col("_n_idx")).cast("bigint").alias("referral_rows"),
        F.approx_count_distinct(pid, rsd).alias("patients"))


def join_fanout_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients whose index or employment records multiply their referral rows.

    Each table is counted per patient first; the three count tables (one row per
    patient) are then joined, so no fan-out row is ever produced.
    """
    src = load_sources(spark, source_dir)
    pid = "LocalPatientID"
    ref = (src.referrals.where(F.col(pid).isNotNull()).groupBy(pid)
           .agg(F.count(F.lit(1)).alias("referral_rows")))
    idx = src.index.groupBy(pid).agg(F.count(F.lit(1)).alias("index_rows"))
    emp = src.employment.groupBy(pid).agg(F.count(F.lit(1)).alias("employment_rows"))
    counts = ref.join(idx, pid, "left").join(emp, pid, "left").fillna(
        0, ["index_rows", "employment_rows"])
    joined = F.when(F.col("index_rows") > 0,
                    F.col("referral_rows") * F.col("index_rows")
                    * F.greatest(F.lit(1), F.col("employment_rows"))).otherwise(F.col("referral_rows"))
    return (counts.withColumn("joined_rows", joined.cast("bigint"))
            .where(F.col("joined_rows") > F.col("referral_rows"))
            .select(pid, "referral_rows", F.col("index_rows").cast("bigint"),
                    F.col("employment_rows").cast("bigint"), "joined_rows"))


# Values the study's code lists recognise, per profiled column.
COMPLAINT_CODES = ("Depression", "Anxiety and stress related disorders (Total)", "Unspecified",
                   "Invalid Data supplied", "Other")
PROVIDER_CODES = tuple(f"ZP{i:03d}" for i in range(1, 49))
DECILE_CODES = tuple(str(i) for i in range(1, 11))
GENDER_CODES = ("1", "2")
ETHNIC_CODES = tuple(code for codes in R.ETHNIC_GROUPS.values() for code in codes)
STATUS_CODES = ("01", "02", "04", "08", "ZZ")
HOURS_CODES = ("01", "02", "03", "04", "98")
INDICATOR_CODES = ("Y", "N")

PROFILED = {
    S.REFERRALS: {"PrimaryPresentingComplaint": COMPLAINT_CODES},
    S.PATIENT_INDEX: {"OrgID_Provider": PROVIDER_CODES, "IndicesOfDeprivationDecile": DECILE_CODES,
                      "Gender": GENDER_CODES, "EthnicCategory": ETHNIC_CODES},
    S.EMPLOYMENT: {"EmployStatus": STATUS_CODES, "WeekHoursWorked": HOURS_CODES,
                   "JSAInd": INDICATOR_CODES, "UCInd": INDICATOR_CODES,
                   "BenefitRecInd": INDICATOR_CODES, "SSPInd": INDICATOR_CODES,
                   "SelfEmployInd": INDICATOR_CODES},
}


def code_value_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw value of every coded column: row count and whether it is recognised.

    One pass per table: each row is expanded into its (column, value) pairs and counted.
    """
    parts = []
    for table, columns in PROFILED.items():
        df = read_source(spark, source_dir, table)
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                   F.col(c).cast("string").alias("value"),
                                   F.coalesce(F.col(c).isin(*codes), F.lit(False)).alias("recognised"))
                          for c, codes in columns.items()])
        parts.append(df.select(F.explode(pairs).alias("p"))
                     .groupBy(F.col("p.column_name").alias("column_name"),
                              F.col("p.value").alias("value"),
                              F.col("p.recognised").alias("recognised"))
                     .agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(table).alias("table_name"), "column_name", "value", "rows",
                             "recognised"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_record_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Referrals with more than one row: copies loaded twice and repeated returns.

    A referral's periods are gathered as a set, never longer than there are month ends. A second
    distinct count would have every row shuffled three times over.
    """
    ref = read_source(spark, source_dir, S.REFERRALS)
    return (ref.groupBy("ReferralID").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("RecordNumber").alias("distinct_records"),
        F.collect_set("ReportingPeriodEndDate").alias("periods"))
        .where(F.col("rows") > 1)
        .select("ReferralID", "rows", F.col("distinct_records").cast("bigint"),
                (F.col("rows") - F.col("distinct_records")).cast("bigint").alias("loaded_twice"),
                F.size("periods").cast("bigint").alias("returns"),
                F.array_min("periods").alias("first_period"), F.array_max("periods").alias("last_period")))


def segment_filter(spark: SparkSession, source_dir: str, segment: Segment = Segment(),
                   cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Row ids of the cohort rows of one segment."""
    return filter_segment(cohort_base(spark, source_dir, cfg), segment).select(*C.ROW_KEY)


def segment_sizes(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Rows, sampleable rows, recoveries and equal-quota sample size for all 756 segments.

    Cohort rows are counted per (symptom, gender, age, ethnicity, decile) cell, where a
    value that is no listed choice is NULL (it only belongs to All). Only that small
    cell table is expanded into the up to 16 segments each cell belongs to.
    """
    rows = cohort_base(spark, source_dir, cfg)
    cells = rows.select(
        *[own.alias(name) for name, own in own_choices().items()],
        F.col("indices_converted").alias("decile"), "binary_recovery",
    ).groupBy(*SEGMENT_COLS, "decile").agg(
        F.count(F.lit(1)).alias("n"), F.sum("binary_recovery").cast("bigint").alias("rec"))
    expanded = cells
    for c in SEGMENT_COLS:
        expanded = expanded.withColumn(c, F.explode(F.filter(F.array(F.col(c), F.lit(ALL)),
                                                             lambda v: v.isNotNull())))
    sampleable = F.col("decile").isin(*cfg.deciles)
    per_decile = expanded.groupBy(*SEGMENT_COLS, "decile").agg(
        F.sum("n").alias("n"), F.sum("rec").alias("rec"))
    sizes = per_decile.groupBy(*SEGMENT_COLS).agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(sampleable, F.col("n")).otherwise(F.lit(0))).alias("sampleable"),
        F.sum("rec").alias("recovered"),
        F.sum(F.when(sampleable, F.least(F.col("n"), F.lit(cfg.decile_quota)))
              .otherwise(F.lit(0))).alias("sample_rows"))
    grid = local_table(spark, [s.as_tuple() for s in all_segments()],
                                 ", ".join(f"{c} string" for c in SEGMENT_COLS))
    return (grid.join(sizes, list(SEGMENT_COLS), "left")
            .select(*SEGMENT_COLS,
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("rows", "sampleable", "recovered", "sample_rows")]))


def decile_distribution(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Feature rows per decile value with share and equal / proportional quotas."""
    counts = (feature_table(spark, source_dir, cfg).groupBy("indices_converted")
              .agg(F.count(F.lit(1)).alias("rows")))
    valid = F.col("indices_converted").isin(*cfg.deciles)
    # The count table has one row per distinct decile value, so this window is small.
    n_valid = F.sum(F.when(valid, F.col("rows")).otherwise(F.lit(0))).over(Window.partitionBy())
    c = counts.withColumn("_N", n_valid)
    return c.select(
        "indices_converted", F.col("rows").cast("bigint"),
        F.when(valid, F.try_divide(F.col("rows").cast("double"), F.col("_N").cast("double"))).alias("share"),
        F.when(valid, F.least(F.col("rows"), F.lit(cfg.decile_quota))).otherwise(F.lit(0))
        .cast("bigint").alias("equal_quota"),
        F.when(valid, F.least(F.floor(F.lit(cfg.sample_total) * F.col("rows") / F.col("_N")),
                              F.col("rows"))).otherwise(F.lit(0)).cast("bigint").alias("proportional_quota"))
