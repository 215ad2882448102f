"""The version that counts among several records of the same referral or patient.

A referral is sent again in later monthly returns with updated values. Its current version
is the row of the latest return, the larger record number among several of that return. The
version counts as a whole: a NULL in it replaces an earlier value. Both operators are partial
aggregations, so a referral or patient with very many rows is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outcomelab.operators.cohort import EMPLOYMENT_COLUMNS, INDEX_COLUMNS
from outcomelab.sources import schemas as S


def current_versions(referrals: DataFrame, *columns: str, added_up: str | None = None,
                     sent: Column | None = None) -> DataFrame:
    """One row per ``ReferralID`` with ``columns`` of its current version.

    The column ``added_up`` is summed over all rows of the referral. Where ``sent`` is false, a
    row only adds to that sum and is no version.
    """
    version = F.struct("ReportingPeriodEndDate", "RecordNumber")
    if sent is not None:
        version = F.when(sent, version)
    newest = F.max_by(F.struct(*columns), version).alias("newest")
    sums = [F.sum(added_up).alias(added_up)] if added_up else []
    return (referrals.groupBy("ReferralID").agg(newest, *sums)
            .select("ReferralID", "newest.*", *([added_up] if added_up else [])))


def latest_index_records(index: DataFrame, *columns: str) -> DataFrame:
    """One row per patient with ``columns`` of the index record with the largest number."""
    latest = F.max_by(F.struct(*columns), "RecordNumber").alias("latest")
    return index.groupBy("LocalPatientID").agg(latest).select("LocalPatientID", "latest.*")


def people(index: DataFrame, employment: DataFrame) -> DataFrame:
    """One row per patient of the index: its latest record and its latest employment record, if any."""
    latest = F.max_by(F.struct(*EMPLOYMENT_COLUMNS), "EmploymentID").alias("latest")
    jobs = employment.groupBy("LocalPatientID").agg(latest).select("LocalPatientID", "latest.*")
    return latest_index_records(index, *INDEX_COLUMNS).join(jobs, "LocalPatientID", "left")


def join_people(rows: DataFrame, patients: DataFrame, hot: list[int], key: str) -> DataFrame:
    """``rows`` left-joined to ``patients``, which has one row per ``LocalPatientID``.

    Rows of the ``hot`` patients (``operators.cohort.hot_patients``) and rows without a patient
    are dealt over all shuffle partitions by a hash of ``key``.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    patient = F.col("LocalPatientID")
    deal = F.when(patient.isNull() | patient.isin(hot), F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int"))
    salts = F.when(patient.isin(hot), F.sequence(F.lit(0), F.lit(partitions - 1)))
    return (rows.withColumn("_salt", F.coalesce(deal, F.lit(0)))
            .join(patients.withColumn("_salt", F.explode(F.coalesce(salts, F.array(F.lit(0))))),
                  ["LocalPatientID", "_salt"], "left").drop("_salt"))


def identified_patient() -> Column:
    """The patient id, or NULL where it stands for many people."""
    return F.when(F.col("LocalPatientID") != S.PLACEHOLDER_PATIENT, F.col("LocalPatientID"))
