"""Session helpers: driver-made tables, spreading, lineage cuts and source listings."""

import math

from pyspark.sql import functions as F

from outcomelab.session import cut_lineage, local_table, spread, work_root
from outcomelab.sources import tables as TB


def test_local_table_keeps_types_and_nulls(spark):
    rows = [("a", 1, 2.5, [1.0, float("nan")], None, True), (None, None, None, None, 7, False)]
    df = local_table(spark, rows, "s string, i int, d double, arr array<double>, "
                                  "b bigint, f boolean")
    got = df.collect()
    assert df.schema.simpleString() == (
        "struct<s:string,i:int,d:double,arr:array<double>,b:bigint,f:boolean>")
    assert got[0]["s"] == "a" and got[0]["i"] == 1 and math.isnan(got[0]["arr"][1])
    assert got[1]["s"] is None and got[1]["b"] == 7 and got[1]["f"] is False
    assert local_table(spark, [], "x int").count() == 0


def test_local_table_plan_has_no_python_scan(spark):
    df = local_table(spark, [(1,), (2,)], "x int").groupBy().sum("x")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonRDD" not in plan and df.first()[0] == 3


def test_spread_uses_every_core(spark):
    df = spread(spark.range(100).withColumn("k", F.col("id") % 7), "k")
    assert df.rdd.getNumPartitions() == max(
        spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def test_cut_lineage_writes_under_the_work_root(spark):
    df = spark.range(10).withColumn("sq", F.col("id") * F.col("id"))
    cut = cut_lineage(df)
    assert sorted(r["sq"] for r in cut.collect()) == [i * i for i in range(10)]
    files = cut.inputFiles()
    assert files and all(work_root(spark).split(":")[-1] in f for f in files)


def test_rows_added_to_a_source_count_at_the_next_read(spark, tmp_path):
    path = f"{tmp_path}/dq_returns.parquet"
    spark.range(50).write.parquet(path)
    assert TB.raw_table(spark, str(tmp_path), "dq_returns").count() == 50
    spark.range(50).write.mode("append").parquet(path)
    assert TB.raw_table(spark, str(tmp_path), "dq_returns").count() == 100
