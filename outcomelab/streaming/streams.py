"""Incremental cohort jobs on Structured Streaming.

Referral rows arrive as a stream (any order, any batch size) and are joined to the
patient index and employment tables, which are fixed for a run (a stream-static left
join, so each micro-batch is joined like the batch job). At the start of a run the
patient side (index left-joined to employment) is written once as a table bucketed on
the patient id: each micro-batch then scans it with pruned columns and pushed filters
instead of joining index and employment again, and a large patient side is read in its
buckets, so only the micro-batch's own rows are shuffled. The table is dropped when the
run ends. No watermark is set:
late discharges count in full. The aggregated state is keyed by month (and provider),
so it stays small however long the stream runs.

Exactly-once:

* ``cohort_features_stream`` appends to a Parquet file sink. The sink's commit log and
  the query checkpoint make a restart resume where it stopped, with no row lost or
  written twice.
* the running counts keep their state in the checkpoint; each micro-batch writes the
  complete current result under its batch id, and readers take the newest committed
  batch, so a replayed batch overwrites its own output instead of adding to it.

Each job runs with ``availableNow`` (all data present, then stop) and returns the
stored result; ``location`` names the folder holding output and checkpoint. By default
it follows from the source and the settings, so the next run resumes.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outcomelab.config import DEFAULT, StudyConfig
from outcomelab.operators import cohort as C
from outcomelab.session import local_table, work_root
from outcomelab.sources import schemas as S
from outcomelab.sources.tables import read_source, store_database


def referral_stream(spark: SparkSession, source_dir: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The referral table read as a stream: a catalog table, or files with the declared schema."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if source_dir.startswith("catalog:"):
        return reader.table(f"{source_dir[len('catalog:'):]}.{S.REFERRALS}")
    return reader.schema(S.REFERRAL_SCHEMA).parquet(_stream_path(spark, source_dir.rstrip("/"), f"{S.REFERRALS}.parquet"))


def file_system(spark: SparkSession, path: str):
    """A path and the file system it lies on."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _stream_path(spark: SparkSession, folder: str, name: str) -> str:
    """A folder of files streams as is; a single file is named by an exact-name glob,
    since the file source lists folders or globs."""
    path, fs = file_system(spark, f"{folder}/{name}")
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        return f"{folder}/{{{name}}}"
    return f"{folder}/{name}"


def write_patient_side(spark: SparkSession, source_dir: str) -> str:
    """Write the patient side as a table bucketed on the patient id; returns its name.

    One bucket per shuffle partition, each written by one task, so a bucket is one file.
    """
    index = read_source(spark, source_dir, S.PATIENT_INDEX)
    employment = read_source(spark, source_dir, S.EMPLOYMENT)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"`{store_database(spark)}`.`stream_patients_{uuid.uuid4().hex[:12]}`"
    (C.patient_side(index, employment).repartition(buckets, "_patient")
     .write.bucketBy(buckets, "_patient").format("parquet").saveAsTable(name))
    return name


def streaming_cohort(spark: SparkSession, source_dir: str, cfg: StudyConfig, patients: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Cohort rows with derived columns for each arriving referral row, joined to the
    patient-side table ``patients`` (see ``write_patient_side``)."""
    referrals = referral_stream(spark, source_dir, max_files_per_trigger)
    joined = C.join_referrals(referrals, spark.table(patients))
    return C.enrich(C.cohort_filter(joined, cfg), cfg)


@contextmanager
def patient_side_table(spark: SparkSession, source_dir: str):
    """The patient-side table for one run; dropped (with its files) when the run ends."""
    name = write_patient_side(spark, source_dir)
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def default_location(spark: SparkSession, name: str, source_dir: str, cfg: StudyConfig) -> str:
    """Where a stream keeps its output and progress: the same for the same source and
    settings, so that a later run goes on where the last one stopped."""
    return f"{work_root(spark)}/{name}-{cfg.digest(source_dir)}"


def run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def cohort_features_stream(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT,
                           location: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the stored feature table current as referral rows stream in."""
    loc = location or default_location(spark, "cohort-features-stream", source_dir, cfg)
    with patient_side_table(spark, source_dir) as patients:
        rows = C.features(streaming_cohort(spark, source_dir, cfg, patients,
                                           max_files_per_trigger))
        query = (rows.writeStream.format("parquet").outputMode("append")
                 .option("path", f"{loc}/table")
                 .option("checkpointLocation", f"{loc}/checkpoint")
                 .trigger(availableNow=True).start())
        run(query)
    return spark.read.schema(rows.schema).parquet(f"{loc}/table")


def _snapshot_writer(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Not coalesced: one task would then hold the running counts of every partition at once.
        batch.repartition(1).write.mode("overwrite").parquet(f"{out}/batch={batch_id:012d}")
    return write


def latest_snapshot(spark: SparkSession, out: str, schema) -> DataFrame:
    """The newest committed complete result written by a snapshot stream."""
    path, fs = file_system(spark, out)
    done = []
    if fs.exists(path):
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.startswith("batch=") and fs.exists(
                    file_system(spark, f"{out}/{name}/_SUCCESS")[0]):
                done.append(name)
    if not done:
        return local_table(spark, [], schema)
    return spark.read.schema(schema).parquet(f"{out}/{max(done)}")


def _running_counts(spark: SparkSession, source_dir: str, cfg: StudyConfig, count_rows,
                    name: str, location: str | None,
                    max_files_per_trigger: int | None) -> DataFrame:
    """Run ``count_rows(cohort stream)`` with complete per-batch snapshots; newest result."""
    loc = location or default_location(spark, name, source_dir, cfg)
    with patient_side_table(spark, source_dir) as patients:
        counts = count_rows(streaming_cohort(spark, source_dir, cfg, patients,
                                             max_files_per_trigger))
        query = (counts.writeStream.outputMode("complete")
                 .foreachBatch(_snapshot_writer(f"{loc}/snapshots"))
                 .option("checkpointLocation", f"{loc}/checkpoint")
                 .trigger(availableNow=True).start())
        run(query)
    return latest_snapshot(spark, f"{loc}/snapshots", counts.schema)


def monthly_recovery_stream(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT,
                            location: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Running cohort rows and recoveries per discharge month."""
    def count_rows(rows: DataFrame) -> DataFrame:
        return (rows.groupBy(F.trunc("ServDischDate", "month").alias("month"))
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.sum("binary_recovery").cast("bigint").alias("recovered")))
    out = _running_counts(spark, source_dir, cfg, count_rows, "monthly-recovery-stream",
                          location, max_files_per_trigger)
    return out.withColumn("recovery_rate", F.try_divide(F.col("recovered").cast("double"),
                                                        F.col("rows").cast("double")))


def six_week_wait_stream(spark: SparkSession, source_dir: str, cfg: StudyConfig = DEFAULT,
                         location: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Running six-week waiting-target counts per provider and referral month."""
    def count_rows(rows: DataFrame) -> DataFrame:
        return (rows.where(F.col("ReferralRequestReceivedDate").isNotNull())
                .groupBy("OrgID_Provider",
                         F.trunc("ReferralRequestReceivedDate", "month").alias("month"))
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.count("days_passed").alias("known_wait"),
                     F.sum("six_week_wait").cast("bigint").alias("within_six_weeks")))
    out = _running_counts(spark, source_dir, cfg, count_rows, "six-week-wait-stream",
                          location, max_files_per_trigger)
    return out.withColumn("rate", F.try_divide(F.col("within_six_weeks").cast("double"),
                                               F.col("rows").cast("double")))
