"""Rows picked by their keys, whatever the size of the bit arrays."""

import pytest
from pyspark.sql import functions as F

from outcomelab.llm import rows
from outcomelab.llm.members import possible_rows, split_rows
from tests.llm.support import ODD, documents


@pytest.mark.parametrize("most_bits", [1 << 30, 1 << 10])
def test_rows_are_split_exactly(spark, most_bits):
    """Arrays far too short for the keys leave some undecided, and the join settles those."""
    docs = spark.range(20_000).select((F.col("id") % 15_000).alias("doc_id"), F.lit("x").alias("text"))
    keys = docs.select(F.col("doc_id").alias("key")).distinct()
    wanted, others = split_rows(docs, F.col("doc_id"), keys.filter("key % 3 = 0"),
                                keys.filter("key % 3 > 0"), most_bits)
    assert wanted.columns == others.columns == docs.columns
    for part, rule in ((wanted, "doc_id % 3 = 0"), (others, "doc_id % 3 > 0")):
        assert part.exceptAll(docs.filter(rule)).isEmpty() and docs.filter(rule).exceptAll(part).isEmpty()


def test_split_does_not_shuffle_rows(spark):
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    keys = docs.select(F.col("doc_id").alias("key"))
    for part in split_rows(docs, F.col("doc_id"), keys.filter("key < 300"), keys.filter("key >= 300")):
        plan = part._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and "Join" not in plan


def test_possible_rows_hold_all_wanted_and_few_others(spark):
    docs = spark.range(50_000).withColumnRenamed("id", "doc_id")
    found = possible_rows(docs, F.col("doc_id"), spark.range(5000).withColumnRenamed("id", "key"))
    assert found.filter("doc_id < 5000").count() == 5000
    assert found.count() < 8000


def test_decisions_apply_to_rows_with_columns_of_any_type(spark):
    docs = documents(spark, ODD).withColumn("more", F.create_map(F.lit("a"), F.col("lang")))
    decisions = docs.select("doc_id", rows.text_digest(F.col("text")).alias("text_sha256"),
                            (F.coalesce("doc_id", F.lit(0)) != 9).alias("kept"))
    kept = rows.keep_decided(docs, decisions)
    assert kept.columns == docs.columns
    expected = {(i, t or "") for i, t in ODD if i != 9}
    assert sorted(((r["doc_id"], r["text"] or "") for r in kept.collect()), key=str) == sorted(expected, key=str)
