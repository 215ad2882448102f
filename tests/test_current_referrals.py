"""The stored table of current referrals, fed in different ways. All rows are made up."""

import datetime as dt
import itertools
from dataclasses import replace

import pytest

from outcomelab.sources import schemas as S
from outcomelab.streaming import current_referrals as CR

MONTHS = [dt.date(2022, 1, 31), dt.date(2022, 2, 28), dt.date(2022, 3, 31)]
LATE_TEXT = "  Depression\n"


def row(number, referral, month, complaint, contacts):
    return (number, referral, 7, MONTHS[month], None, None, None, True, None, False, complaint, contacts)


RETURNS = [
    [row(1, 1, 0, "Other", 1), row(2, 2, 0, "Other", 1), row(3, 3, 0, None, 1)],
    [row(4, 1, 1, "Other", 2), row(5, 1, 1, None, 3), row(2, 2, 0, "Other", 1), row(2, 2, 0, "Other", 1)],
    [row(6, 2, 2, LATE_TEXT, None), row(7, 4, 2, "Other", 9)],
]
# ReferralID, RecordNumber, complaint, contacts, versions
EXPECTED = {(1, 5, None, 3, 3), (2, 6, LATE_TEXT, None, 2), (3, 3, None, 1, 1), (4, 7, "Other", 9, 1)}


@pytest.fixture
def feed(spark, tmp_path):
    spark.sql(f"CREATE DATABASE feed LOCATION '{tmp_path}/feed'")

    def append(rows):
        (spark.createDataFrame(rows, S.REFERRAL_SCHEMA).coalesce(2)
         .write.mode("append").saveAsTable(f"feed.{S.REFERRALS}"))
    yield append
    spark.sql("DROP DATABASE feed CASCADE")


def rows_of(table):
    return {(r["ReferralID"], r["RecordNumber"], r["PrimaryPresentingComplaint"], r["CareContact_Count"],
             r["versions"]) for r in table.collect()}


@pytest.mark.parametrize("order", list(itertools.permutations(range(3)))[1::2])
def test_any_order_gives_the_same_table(spark, tmp_path, feed, order):
    for i in order:
        feed(RETURNS[i])
        table = CR.follow_referrals(spark, "catalog:feed", f"{tmp_path}/table", 3, max_files_per_trigger=1)
    assert rows_of(table) == EXPECTED
    feed(RETURNS[0] + RETURNS[2])  # sent again
    again = CR.follow_referrals(spark, "catalog:feed", f"{tmp_path}/table")
    assert rows_of(again) == EXPECTED
    assert again.count() == len(EXPECTED)


def test_a_stop_in_a_batch_changes_nothing(spark, tmp_path, feed, monkeypatch):
    location = f"{tmp_path}/table"
    feed(RETURNS[0])
    before = rows_of(CR.follow_referrals(spark, "catalog:feed", location, 3))
    feed(RETURNS[1] + RETURNS[2])

    def stop(*args):
        raise RuntimeError("stopped before publishing")
    with monkeypatch.context() as patch:
        patch.setattr(CR, "local_table", stop)
        with pytest.raises(Exception, match="stopped before publishing"):
            CR.follow_referrals(spark, "catalog:feed", location)
    assert rows_of(CR.current_referrals(spark, location)) == before
    assert rows_of(CR.follow_referrals(spark, "catalog:feed", location)) == EXPECTED


def test_a_batch_repeated_after_publishing_counts_once(spark, tmp_path):
    location = str(tmp_path)
    for batch_id, rows in ((0, RETURNS[0]), (1, RETURNS[1]), (1, RETURNS[1]), (2, RETURNS[2])):
        CR.merge_batch(spark.createDataFrame(rows, S.REFERRAL_SCHEMA), batch_id, location, 2, set())
    assert rows_of(CR.current_referrals(spark, location)) == EXPECTED


def test_a_batch_writes_its_own_rows_only(spark, tmp_path, feed):
    location = f"{tmp_path}/table"
    feed(RETURNS[0])
    CR.follow_referrals(spark, "catalog:feed", location, 2)
    merged = CR.published(spark, location).merged
    for batch_id, rows in ((1, RETURNS[1]), (2, RETURNS[2])):
        CR.merge_batch(spark.createDataFrame(rows, S.REFERRAL_SCHEMA), batch_id, location, 2, set())
    table = CR.published(spark, location)
    assert table.merged == merged
    assert [spark.read.parquet(folder).count() for folder in table.arrived] == [4, 2]
    assert rows_of(CR.current_referrals(spark, location)) == EXPECTED


def test_a_stopped_merge_is_made_up_for(spark, tmp_path, feed, monkeypatch):
    location = f"{tmp_path}/table"
    feed(RETURNS[0])
    CR.follow_referrals(spark, "catalog:feed", location, 2)
    feed(RETURNS[1] + RETURNS[2])

    def stop(*args):
        raise RuntimeError("stopped in the merge")
    with monkeypatch.context() as patch:
        patch.setattr(CR, "_all_current", stop)
        with pytest.raises(RuntimeError, match="stopped in the merge"):
            CR.follow_referrals(spark, "catalog:feed", location)
    assert rows_of(CR.current_referrals(spark, location)) == EXPECTED
    assert rows_of(CR.follow_referrals(spark, "catalog:feed", location)) == EXPECTED
    assert not CR.published(spark, location).arrived


def test_a_merge_reads_back_new_record_numbers_only(spark, tmp_path, feed, monkeypatch):
    feed(RETURNS[0])
    CR.follow_referrals(spark, "catalog:feed", f"{tmp_path}/table", 2)
    feed(RETURNS[1])
    merged, of_merge = [], CR._all_current

    def keep(*args):
        merged.append(of_merge(*args))
        return merged[-1]
    monkeypatch.setattr(CR, "_all_current", keep)
    CR.follow_referrals(spark, "catalog:feed", f"{tmp_path}/table")
    plan = merged[0]._jdf.queryExecution().executedPlan().toString()
    assert "(new#" in plan.split("PartitionFilters: [", 1)[1] and "Join" not in plan


def test_record_numbers_stored_without_a_mark_are_known(spark, tmp_path, feed):
    location, flat = f"{tmp_path}/table", f"{tmp_path}/flat"
    feed(RETURNS[0] + RETURNS[1])
    CR.follow_referrals(spark, "catalog:feed", location, 2)
    table = CR.published(spark, location)
    for name in ("current", "records"):
        rows = spark.read.parquet(*{f"{folder}/{name}" for folder in table.merged.values()})
        rows.drop("new").write.partitionBy("part").parquet(f"{flat}/{name}")
    CR._publish(spark, location, replace(table, merged=dict.fromkeys(table.merged, flat)))
    feed(RETURNS[1] + RETURNS[2])
    assert rows_of(CR.follow_referrals(spark, "catalog:feed", location)) == EXPECTED


def test_empty_returns_and_rows_without_a_month_or_referral(spark, tmp_path, feed):
    location = f"{tmp_path}/table"
    feed([])
    assert rows_of(CR.follow_referrals(spark, "catalog:feed", location, 1)) == set()
    monthless = [(number, 9, 7, None, *[None] * 6, "Other", number) for number in (8, 9)]
    feed([*monthless, (10, None, *monthless[0][2:]), *RETURNS[0]])
    for _ in range(2):
        table = CR.follow_referrals(spark, "catalog:feed", location)
        assert rows_of(table) == {(9, 9, "Other", 9, 2), (1, 1, "Other", 1, 1), (2, 2, "Other", 1, 1), (3, 3, None, 1, 1)}
        feed([])
