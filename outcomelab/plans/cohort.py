"""Jobs that build and check the study cohort.

Each job takes ``(spark, source_dir)``, where ``source_dir`` locates the source tables
(see ``outcomelab.sources.tables``), and returns a lazy DataFrame. They all share one
plan shape: schema-checked scans, the two left joins, the cohort filters (pushed into
the scans by Catalyst) and native column expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outcomelab.config import DEFAULT, StudyConfig
from outcomelab.operators import cohort as C
from outcomelab.operators.reshape import rows_from_measures
from outcomelab.sources.tables import load_sources, source_table_report


def cohort_base(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Cohort rows with all source and derived columns."""
    return C.cohort_rows(load_sources(spark, source_dir), cfg)


def feature_table(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    return C.features(cohort_base(spark, source_dir, cfg))


def read_source_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source table: rows and whether its columns match the declared schema."""
    return source_table_report(spark, source_dir)


def cohort_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row ids of every referral x index x employment row of the cohort join."""
    return C.cohort_join(load_sources(spark, source_dir)).select(*C.ROW_KEY)


def cohort_filter(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Row ids of the joined rows that pass the cohort rules."""
    src = load_sources(spark, source_dir)
    return C.cohort_filter(C.cohort_join(src), cfg).select(*C.ROW_KEY)


def analysis_columns(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The fifteen raw analysis columns of each cohort row, age renamed."""
    src = load_sources(spark, source_dir)
    rows = C.with_waiting(C.cohort_filter(C.cohort_join(src), cfg))
    return rows.select(
        *C.ROW_KEY, "IndicesOfDeprivationDecile", "PrimaryPresentingComplaint",
        "Recovery_Flag", "EmployStatus", "JSAInd", "UCInd", "BenefitRecInd", "SSPInd",
        "SelfEmployInd", "WeekHoursWorked", "six_week_wait", "CareContact_Count",
        F.col("Age_RP_StartDate").alias("age"), "Gender", "EthnicCategory")


def demographic_groups(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Ethnic group, gender group and age band of each cohort row."""
    src = load_sources(spark, source_dir)
    rows = C.with_demographics(C.cohort_filter(C.cohort_join(src), cfg), cfg)
    return rows.select(*C.ROW_KEY, "Ethnicity", "gender_groups", "age_groups")


def employment_recode(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Cleaned weekly hours and filled employment status of each cohort row."""
    src = load_sources(spark, source_dir)
    rows = C.with_employment_codes(C.cohort_filter(C.cohort_join(src), cfg))
    return rows.select(*C.ROW_KEY, "WeekHoursWorkedCleaned", "EmployStatusNoNulls")


def indicator_flags(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The ten 0/1 indicator columns of each cohort row."""
    return cohort_base(spark, source_dir, cfg).select(*C.ROW_KEY, *C.INDICATOR_COLUMNS)


def waiting_days(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Wait from referral to first session, missing-date markers and the six-week flag."""
    src = load_sources(spark, source_dir)
    rows = C.with_waiting(C.cohort_filter(C.cohort_join(src), cfg))
    return rows.select(*C.ROW_KEY, "referral_null", "treatment_null", "days_passed",
                       "six_week_wait")


def deprivation_decile(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The deprivation decile of each cohort row as a whole number."""
    return cohort_base(spark, source_dir, cfg).select(*C.ROW_KEY, "indices_converted")


def cohort_features(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The model feature table: one label, the decile and eight 0/1 predictors per row."""
    return feature_table(spark, source_dir, cfg)


def recovery_rate_by_decile(spark: SparkSession, source_dir: str,
                            cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Cohort rows, recoveries and recovery rate per deprivation decile (NULL included)."""
    return (feature_table(spark, source_dir, cfg)
            .groupBy("indices_converted")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("binary_recovery").cast("bigint").alias("recovered"))
            .withColumn("recovery_rate", F.col("recovered") / F.col("rows")))


def cohort_funnel_counts(spark: SparkSession, source_dir: str,
                         cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Rows left after each cohort stage, from source rows to recovered cohort rows.

    One column-less count per source table, and the joined-row stages from per-patient
    count tables (``operators.cohort.funnel_counts``) -- the joined rows themselves are
    never formed.
    """
    src = load_sources(spark, source_dir)
    table_counts = [
        ("referral_rows", src.referrals), ("index_rows", src.index),
        ("employment_rows", src.employment),
    ]
    parts = [
        rows_from_measures(df.agg(F.count(F.lit(1)).alias(name)), [name], order_start=i + 1)
        for i, (name, df) in enumerate(table_counts)
    ]
    staged = C.funnel_counts(src, cfg)
    parts.append(rows_from_measures(staged, staged.columns, order_start=4))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("stage_order", "stage", "rows")


def flag_totals(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Total of each indicator flag and edge-case row counts over the cohort, in one pass."""
    rows = cohort_base(spark, source_dir, cfg)
    measures = {name: F.count_if(F.col(name) == 1) for name in C.INDICATOR_COLUMNS}
    measures.update({
        "age_18": F.count_if(F.col("Age_RP_StartDate") == 18),
        "gender_X": F.count_if(F.col("Gender") == "X"),
        "wait_42": F.count_if(F.col("days_passed") == 42),
        "wait_43": F.count_if(F.col("days_passed") == 43),
        "wait_negative": F.count_if(F.col("days_passed") < 0),
        "wait_unknown": F.count_if(F.col("days_passed").isNull()),
        "status_ZZ": F.count_if(F.col("EmployStatus") == "ZZ"),
        "no_employment": F.count_if(F.col("employment_id").isNull()),
        "full_time_and_unemployed": F.count_if(
            (F.col("binary_full_time_employment_status") == 1)
            & (F.col("binary_unemployment_status") == 1)),
    })
    wide = rows.agg(*[m.alias(n) for n, m in measures.items()])
    return rows_from_measures(wide, list(measures), with_order=False).select(
        F.col("stage").alias("measure"), "rows")


def provider_cohort_funnel(spark: SparkSession, source_dir: str,
                           cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Joined rows per provider code left after each cohort rule, and recovered rows.

    Shows where each service's referrals drop out of the study (not discharged in the
    period, treatment not completed, a provider off the list, no known decile), to
    check the provider selection and each provider's data. The provider is the index
    record's code as stored; referral rows without an index record have NULL. Counted
    from per-patient count tables, so the joined rows are never formed.
    """
    return C.funnel_counts(load_sources(spark, source_dir), cfg, by="OrgID_Provider")
