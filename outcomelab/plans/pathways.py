"""Jobs that follow referrals and patients over time.

They read each referral's current version (``outcomelab.operators.versions``), so a referral
counts once however often it was sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outcomelab.config import DEFAULT, StudyConfig
from outcomelab.functions import recode as R
from outcomelab.functions.flags import SIX_WEEKS_DAYS
from outcomelab.operators import cohort as C
from outcomelab.operators import timelines as T
from outcomelab.operators.versions import (current_versions, identified_patient, join_people,
                                           latest_index_records)
from outcomelab.sources import schemas as S
from outcomelab.sources.tables import read_source


def count_true(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("n")).otherwise(0)).cast("bigint")


def employment_change(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Employment status at referral against that at discharge, for completed treatments.

    Shows who gained or lost work during therapy: referrals and recoveries per pair of
    statuses. A status is NULL where it isn't known, as for people without an id.
    """
    referrals = current_versions(
        read_source(spark, source_dir, S.REFERRALS), "LocalPatientID", "ReferralRequestReceivedDate",
        "ServDischDate", "CompletedTreatment_Flag", "Caseness_Flag", "Recovery_Flag")
    episodes = (referrals.filter(C.completed_caseness() & C.discharged_between(cfg))
                .groupBy(identified_patient().alias("patient"),
                         F.col("ReferralRequestReceivedDate").alias("referral"),
                         F.col("ServDischDate").alias("discharge"))
                .agg(F.count("*").alias("referrals"), F.count_if("Recovery_Flag").alias("recovered")))
    records = (read_source(spark, source_dir, S.EMPLOYMENT)
               .join(read_source(spark, source_dir, S.EMPLOYMENT_DATES), "EmploymentID")
               .select(identified_patient().alias("patient"), F.col("RecordedDate").alias("day"),
                       "EmploymentID", "EmployStatus")
               .filter("patient IS NOT NULL AND day IS NOT NULL")
               .groupBy("patient", "day")
               .agg(F.max_by(F.struct(F.col("EmployStatus").alias("status")), "EmploymentID").alias("last"))
               .select("patient", "day", "last.status"))
    known = T.status_on_days(episodes.filter("patient IS NOT NULL"), records,
                             {"referral": "status_at_referral", "discharge": "status_at_discharge"})
    return (known.unionByName(episodes.filter("patient IS NULL"), allowMissingColumns=True)
            .groupBy("status_at_referral", "status_at_discharge")
            .agg(F.sum("referrals").alias("referrals"), F.sum("recovered").alias("recovered")))


def return_after_discharge(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long patients stay away after completed treatment, recovered or not.

    A product-limit estimate: spells still open at the last return count as long as they were
    seen. People without an id are left out, since their referrals can't be linked.
    """
    table = read_source(spark, source_dir, S.REFERRALS)
    end = F.lit(table.agg(F.max("ReportingPeriodEndDate")).first()[0]).cast("date")
    referrals = current_versions(
        table, "LocalPatientID", "ReferralRequestReceivedDate", "ServDischDate",
        "CompletedTreatment_Flag", "Caseness_Flag", "Recovery_Flag").select(
            identified_patient().alias("patient"), "*").filter("patient IS NOT NULL")
    request = F.when(F.col("ReferralRequestReceivedDate") <= end, F.col("ReferralRequestReceivedDate"))
    requests = (referrals.groupBy("patient", request.alias("day")).agg(F.count("*").alias("n"))
                .filter("day IS NOT NULL"))
    discharge = F.col("ServDischDate")
    discharges = (referrals.filter(C.completed_caseness() & (discharge <= end))
                  .groupBy("patient", discharge.alias("day"), F.when(request > discharge, request).alias("own_day"),
                           F.when(F.col("Recovery_Flag"), 1).otherwise(0).alias("binary_recovery"))
                  .agg(F.count("*").alias("spells")))
    spells = T.next_other_event(discharges, requests)
    lengths = (spells.groupBy("binary_recovery",
                              F.datediff(F.coalesce("next_day", end), "day").alias("day"))
               .agg(F.sum(F.when(F.col("next_day").isNotNull(), F.col("spells")).otherwise(0)).alias("ended"),
                    F.sum("spells").alias("total")))
    return T.product_limit(lengths, "binary_recovery").select(
        "binary_recovery", "day", "at_risk", F.col("ended").alias("returned"), F.col("stays").alias("still_away"))


def waiting_list_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each provider's waiting list and patients in treatment at every month end.

    A referral adds itself to a list on the day its state begins and leaves it on the day it
    ends; running totals of these changes are the lists. A referral is one row until it has its
    provider; its changes are added up where they arise, so only totals per provider and day move.
    """
    table = read_source(spark, source_dir, S.REFERRALS)
    # Month ends are days of the calendar, so there are never many.
    months = [r[0] for r in table.select("ReportingPeriodEndDate").distinct().collect()]
    if not months:
        months = [None]
    request, discharge = F.col("ReferralRequestReceivedDate"), F.col("ServDischDate")
    referrals = current_versions(table, "LocalPatientID", "ReferralRequestReceivedDate", "ServDischDate",
                                 "TherapySession_FirstDate")
    seen = referrals.filter(request.isNotNull() & (discharge.isNull() | (discharge > request)))
    providers = latest_index_records(read_source(spark, source_dir, S.PATIENT_INDEX), "OrgID_Provider")
    hot = C.hot_patients(table, int(spark.conf.get("spark.sql.shuffle.partitions")))
    seen = join_people(seen, providers, hot, "ReferralID")
    treated = F.greatest(F.col("TherapySession_FirstDate"), request)
    seen = (seen.withColumn("treated", F.when(F.col("TherapySession_FirstDate").isNotNull()
                                              & (discharge.isNull() | (treated < discharge)), treated))
            .withColumn("served", F.coalesce("treated", discharge))
            .withColumn("overdue", F.date_add(request, SIX_WEEKS_DAYS + 1))
            .withColumn("overdue", F.when(F.col("served").isNull() | (F.col("overdue") < F.col("served")),
                                          F.col("overdue"))))

    def change(day: Column, waiting: int, in_treatment: int, over_six_weeks: int) -> Column:
        return F.struct(day.alias("day"), F.lit(waiting).alias("waiting"),
                        F.lit(in_treatment).alias("in_treatment"), F.lit(over_six_weeks).alias("over_six_weeks"))

    measures = ["waiting", "in_treatment", "over_six_weeks"]
    changes = F.array(
        change(request, 1, 0, 0), change(F.col("served"), -1, 0, 0),
        change(F.col("treated"), 0, 1, 0), change(F.when(F.col("treated").isNotNull(), discharge), 0, -1, 0),
        change(F.col("overdue"), 0, 0, 1), change(F.when(F.col("overdue").isNotNull(), F.col("served")), 0, 0, -1))
    per_provider = (seen.select("OrgID_Provider", F.inline(changes)).filter("day IS NOT NULL")
                    .groupBy("OrgID_Provider", "day").agg(*[F.sum(m).alias(m) for m in measures]))
    return (T.running_totals(per_provider, "OrgID_Provider", measures, months)
            .filter("waiting + in_treatment > 0").withColumnRenamed("day", "month_end"))


PATHWAY = ("started", "within_six_weeks", "completed", "at_caseness", "recovered")


def treatment_pathway_by_group(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """All referrals from request to recovery, by deprivation, gender, age and ethnicity.

    Shows which groups miss out on treatment. Referrals are counted per patient and state
    before they meet the patient index, so a patient with very many referrals is one row.
    """
    referrals = C.with_waiting(current_versions(
        read_source(spark, source_dir, S.REFERRALS), "LocalPatientID", "ReferralRequestReceivedDate",
        "TherapySession_FirstDate", "CompletedTreatment_Flag", "Caseness_Flag", "Recovery_Flag"))
    completed = F.coalesce("CompletedTreatment_Flag", F.lit(False))
    at_caseness = completed & F.coalesce("Caseness_Flag", F.lit(False))
    states = dict(zip(PATHWAY, (
        F.col("TherapySession_FirstDate").isNotNull(), F.col("six_week_wait") == 1, completed, at_caseness,
        at_caseness & F.coalesce("Recovery_Flag", F.lit(False)))))
    counted = referrals.groupBy("LocalPatientID", *[c.alias(name) for name, c in states.items()]).agg(
        F.count("*").alias("n"))
    people = C.with_demographics(latest_index_records(
        read_source(spark, source_dir, S.PATIENT_INDEX), "Gender", "Age_RP_StartDate", "EthnicCategory",
        "IndicesOfDeprivationDecile"), cfg)
    people = people.withColumn("decile", R.decile_to_int(F.col("IndicesOfDeprivationDecile")).cast("string"))
    groups = {"gender": "gender_groups", "age": "age_groups", "ethnicity": "Ethnicity", "deprivation": "decile"}
    dimensions = F.array(*[
        F.struct(F.lit(name).alias("dimension"), F.coalesce(column, F.lit(R.NOT_KNOWN)).alias("grp"))
        for name, column in groups.items()])
    measures = [F.sum("n").alias("referrals"), *[count_true(F.col(name)).alias(name) for name in PATHWAY]]
    cells = (counted.join(people, "LocalPatientID", "left").groupBy(*groups.values()).agg(*measures))
    return (cells.select(F.inline(dimensions), "referrals", *PATHWAY).groupBy("dimension", "grp")
            .agg(*[F.sum(name).alias(name) for name in ("referrals", *PATHWAY)]))
