"""Streaming jobs: incremental runs resume from the checkpoint without loss or repeats."""

import os

from pyspark.sql import functions as F

from outcomelab.plans import cohort as PC
from outcomelab.streaming import streams as ST


def _write_source(spark, src, dest):
    """Copy index and employment; split referrals into three batches of monthly returns."""
    for name in ("master_patient_index", "employment_data"):
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{dest}/{name}.parquet")
    ref = spark.read.parquet(f"{src}/referral_data.parquet")
    period = F.col("ReportingPeriodEndDate")
    first, second = F.to_date(F.lit("2021-06-30")), F.to_date(F.lit("2021-12-31"))
    return [ref.where(period <= first), ref.where((period > first) & (period <= second)),
            ref.where(period > second)]


def test_incremental_runs_match_batch(spark, sf0001, tmp_path):
    dest = str(tmp_path / "source")
    pieces = _write_source(spark, sf0001, dest)
    folder = f"{dest}/referral_data.parquet"
    loc = str(tmp_path / "stream")
    monthly_loc = str(tmp_path / "monthly")
    # The late pieces arrive after the first runs; each run resumes from its checkpoint.
    for i, piece in enumerate(pieces):
        piece.coalesce(1).write.mode("append").parquet(folder)
        features = ST.cohort_features_stream(spark, dest, location=loc)
        monthly = ST.monthly_recovery_stream(spark, dest, location=monthly_loc,
                                             max_files_per_trigger=1)
    batch = PC.cohort_features(spark, dest)
    assert features.count() == batch.count()
    assert features.exceptAll(batch).count() == 0 and batch.exceptAll(features).count() == 0
    expected = {r["month"]: (r["rows"], r["recovered"]) for r in
                PC.cohort_base(spark, dest).groupBy(F.trunc("ServDischDate", "month").alias("month"))
                .agg(F.count(F.lit(1)).alias("rows"), F.sum("binary_recovery").alias("recovered"))
                .collect()}
    got = {r["month"]: (r["rows"], r["recovered"]) for r in monthly.collect()}
    assert got == expected
    assert os.path.isdir(os.path.join(loc, "checkpoint"))


def test_rerun_without_new_rows_changes_nothing(spark, sf0001, tmp_path):
    loc = str(tmp_path / "again")
    first = ST.six_week_wait_stream(spark, sf0001, location=loc).collect()
    second = ST.six_week_wait_stream(spark, sf0001, location=loc).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))


def test_patient_side_table_is_bucketed_and_dropped_after_the_run(spark, sf0001, tmp_path):
    from outcomelab.operators.cohort import patient_side
    from outcomelab.sources.tables import store_database

    db = store_database(spark)
    with ST.patient_side_table(spark, sf0001) as name:
        detail = {r["col_name"]: r["data_type"] for r in
                  spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
        assert detail.get("Bucket Columns") == "[`_patient`]"
        assert spark.table(name).count() == patient_side(
            spark.read.parquet(f"{sf0001}/master_patient_index.parquet"),
            spark.read.parquet(f"{sf0001}/employment_data.parquet")).count()
    ST.monthly_recovery_stream(spark, sf0001, location=str(tmp_path / "m")).collect()
    left = [t.name for t in spark.catalog.listTables(db) if t.name.startswith("stream_patients_")]
    assert left == []


def test_a_snapshot_is_one_file_but_computed_in_many_tasks(spark, tmp_path):
    batch = spark.range(0, 40, 1, 4).withColumn("task", F.spark_partition_id())
    ST._snapshot_writer(str(tmp_path))(batch, 0)
    stored = ST.latest_snapshot(spark, str(tmp_path), batch.schema)
    assert stored.count() == 40 and len(stored.inputFiles()) == 1
    assert stored.select("task").distinct().count() == 4
