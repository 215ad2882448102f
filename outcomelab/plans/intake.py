"""Intake of submitted referral rows: what is in order is stored, the rest is set aside."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outcomelab.operators.cohort import hot_patients
from outcomelab.operators.versions import identified_patient, join_people
from outcomelab.session import cut_lineage
from outcomelab.sources import schemas as S
from outcomelab.sources.tables import read_source, save_table, store_database

#: What source systems write for an unknown date.
DEFAULT_DATE = "1900-01-01"


def with_reasons(rows: DataFrame) -> DataFrame:
    """Add ``reasons``, every rule that a row breaks; ``known`` tells whether its patient is.

    A NULL date breaks no rule, and equal dates are in order.
    """
    request, first, discharge = (F.col(c) for c in (
        "ReferralRequestReceivedDate", "TherapySession_FirstDate", "ServDischDate"))
    dates, default = (request, first, discharge), F.to_date(F.lit(DEFAULT_DATE))

    def either(*rules):
        return F.array_contains(F.array(*[F.coalesce(rule, F.lit(False)) for rule in rules]), True)

    broken = {
        "unknown_patient": F.col("known").isNull(),
        "default_date": either(*[d == default for d in dates]),
        "dates_out_of_order": either(first < request, discharge < request, discharge < first),
        "after_return": either(*[d > F.col("ReportingPeriodEndDate") for d in dates]),
    }
    return rows.withColumn("reasons", F.array_compact(F.array(*[
        F.when(rule, F.lit(name)) for name, rule in broken.items()])))


def referral_intake(spark: SparkSession, source_dir: str, accepted: str | None = None,
                    set_aside: str | None = None) -> DataFrame:
    """Store referral rows that are in order; return those set aside, with every reason.

    A row is set aside when it belongs to no known patient or contradicts itself. Copies of a
    record count once, so sending them again changes nothing. Both parts are stored with all
    source columns, as the tables ``accepted`` and ``set_aside`` (by default under new names).
    """
    referrals = read_source(spark, source_dir, S.REFERRALS)
    run, database = uuid.uuid4().hex[:12], store_database(spark)
    known = (read_source(spark, source_dir, S.PATIENT_INDEX).filter(identified_patient().isNotNull())
             .select("LocalPatientID").distinct().withColumn("known", F.lit(True)))
    hot = hot_patients(referrals, int(spark.conf.get("spark.sql.shuffle.partitions")))
    once = referrals.dropDuplicates(["RecordNumber"])
    checked = cut_lineage(with_reasons(join_people(once, known, hot, "RecordNumber"))
                          .select(*referrals.columns, "reasons"))
    save_table(checked.filter("size(reasons) = 0").drop("reasons"),
               accepted or f"{database}.referrals_accepted_{run}")
    return save_table(checked.filter("size(reasons) > 0"),
                      set_aside or f"{database}.referrals_set_aside_{run}").select(
                          "RecordNumber", "ReferralID", "reasons")
