"""Results worked out by hand: schema comparison, equal chances, hot patients, unions."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from outcomelab.operators import cohort as C
from outcomelab.operators.sampling import random_top_n, union_samples
from outcomelab.plans import reconcile
from outcomelab.sources.tables import load_sources

INDEX = "RecordNumber long, LocalPatientID long, OrgID_Provider string, Gender string"


@pytest.mark.parametrize("change", [
    lambda df: df.withColumn("extra", F.lit(1)),
    lambda df: df.select("RecordNumber", "OrgID_Provider", "LocalPatientID", "Gender"),
    lambda df: df.withColumnRenamed("Gender", "Sex"),
    lambda df: df.withColumn("Gender", F.col("Gender").cast("int")),
])
def test_schema_differences_are_reported(spark, tmp_path, change):
    rows = spark.createDataFrame([(1, 10, "ZP001", "1")], INDEX)
    rows.write.parquet(f"{tmp_path}/master_patient_index.parquet")
    change(rows).write.parquet(f"{tmp_path}/patient_index_prior.parquet")
    matches = [r["matches"] for r in reconcile.schema_match(spark, str(tmp_path)).collect()]
    assert not all(matches)
    verdict = reconcile.compare_tables(spark, str(tmp_path)).first()
    assert verdict["schema_match"] is False and verdict["equal"] is False
    assert verdict["rows_left"] == verdict["rows_right"] == 1 and verdict["only_left"] == 0


def test_each_copy_of_a_row_has_a_draw_of_its_own(spark):
    df = spark.createDataFrame([("a",)] * 200 + [(f"b{i}",) for i in range(200)], "x string")
    drawn = [r["x"] for r in random_top_n(df, 100, ["x"], 5).collect()]
    assert len(drawn) == 100
    assert 30 <= drawn.count("a") <= 70  # 50 expected; with one common draw it is 0 or 100
    assert Counter(r["x"] for r in random_top_n(df, 900, ["x"], 1).collect())["a"] == 200


def test_union_of_samples_keeps_repeated_rows_and_matches_by_name(spark):
    one = spark.createDataFrame([(1, "a"), (1, "a")], "n int, s string")
    two = spark.createDataFrame([("a", 1), ("b", 2)], "s string, n int")
    got = Counter(tuple(r) for r in union_samples([one, two]).collect())
    assert got == {(1, "a"): 3, (2, "b"): 1}


def test_hot_patient_is_spread_and_no_row_changes(spark, sf001):
    src = load_sources(spark, sf001)
    plain = C.join_referrals(src.referrals, C.patient_side(src.index, src.employment))
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.enabled": "false",
                "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        assert C.hot_patients(src.referrals, 40) == [9999999999]
        salted = C.cohort_join(src)
        assert salted.columns == plain.columns
        sizes = [r["count"] for r in salted.groupBy(F.spark_partition_id()).count().collect()]
        assert max(sizes) < 3 * sum(sizes) / len(sizes)
        key = F.xxhash64(*plain.columns)
        assert Counter(r[0] for r in salted.select(key).collect()) == Counter(
            r[0] for r in plain.select(key).collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
