"""Hash-ranked sampling and the exact stratified split, checked against brute force."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from outcomelab.operators import sampling as SM
from outcomelab.operators.split import split_quotas, stratified_split

KEYS = ["k"]


def _rows(spark, sizes, dup_keys=()):
    """Strata of the given sizes; keys listed in ``dup_keys`` appear twice (copies)."""
    rows, k = [], 0
    for stratum, n in sizes.items():
        for _ in range(n):
            rows.append((k, stratum))
            if k in dup_keys:
                rows.append((k, stratum))
            k += 1
    rows.append((k, None))  # a row without a stratum is never drawn
    return spark.createDataFrame(rows, "k bigint, s int")


def _brute_force(df, quotas, seed, purpose="sample"):
    """The quota lowest (draw, key) rows of each stratum, computed on the driver."""
    scored = df.withColumn("_d", SM.draw_value(seed, purpose, KEYS)).collect()
    out = Counter()
    for s, q in quotas.items():
        members = sorted((r["_d"], r["k"]) for r in scored if r["s"] == s)
        out.update((k, s) for _, k in members[:q])
    return out


@pytest.mark.parametrize("bucket_rows", [1, 4, 16, 1 << 16])
def test_quota_sample_equals_brute_force(spark, bucket_rows):
    df = _rows(spark, {1: 50, 2: 3, 3: 1, 4: 200}, dup_keys={5, 7, 60})
    quotas = {1: 10, 2: 3, 3: 5, 4: 37}
    got = Counter(tuple(r) for r in SM.stratified_quota_sample(
        df, "s", quotas, KEYS, seed=42, bucket_rows=bucket_rows).collect())
    assert got == _brute_force(df, quotas, 42)
    per = Counter(s for _, s in got.elements())
    assert per == {1: 10, 2: 3, 3: 1, 4: 37}


def test_quota_sample_is_sub_multiset_and_partition_independent(spark):
    df = _rows(spark, {1: 300, 2: 40}, dup_keys=set(range(0, 300, 7)))
    quotas = {1: 100, 2: 100}
    a = Counter(tuple(r) for r in SM.stratified_quota_sample(df, "s", quotas, KEYS, 7).collect())
    shuffled = df.repartition(13).orderBy(F.rand(3))
    b = Counter(tuple(r) for r in SM.stratified_quota_sample(shuffled, "s", quotas, KEYS, 7).collect())
    assert a == b
    source = Counter(tuple(r) for r in df.collect())
    assert not (a - source)


def test_quota_sample_small_case(spark):
    df = _rows(spark, {1: 5, 2: 3, 3: 1})
    got = Counter(r["s"] for r in SM.stratified_quota_sample(df, "s", {1: 3, 2: 3, 3: 3}, KEYS, 1)
                  .collect())
    assert got == {1: 3, 2: 3, 3: 1}


def test_zero_quota_draws_nothing(spark):
    df = _rows(spark, {1: 20})
    assert SM.stratified_quota_sample(df, "s", {1: 0}, KEYS, 1).count() == 0


def test_seed_changes_the_draw(spark):
    df = _rows(spark, {1: 500})
    a = {r["k"] for r in SM.stratified_quota_sample(df, "s", {1: 50}, KEYS, 1).collect()}
    b = {r["k"] for r in SM.stratified_quota_sample(df, "s", {1: 50}, KEYS, 2).collect()}
    assert a != b


def test_random_top_n(spark):
    df = _rows(spark, {1: 80, 2: 40})
    assert SM.random_top_n(df, 25, KEYS, 42).count() == 25
    assert SM.random_top_n(df, 1000, KEYS, 42).count() == df.count()


def test_proportional_quotas(spark):
    counts = spark.createDataFrame([(1, 600), (2, 300), (3, 100)], "s int, rows bigint")
    got = {r["s"]: r["quota"] for r in SM.proportional_quotas(counts, "s", 101).collect()}
    assert got == {1: 60, 2: 30, 3: 10}
    got = {r["s"]: r["quota"] for r in SM.proportional_quotas(counts, "s", 5000).collect()}
    assert got == {1: 600, 2: 300, 3: 100}


def test_split_sizes_small_case(spark):
    df = _rows(spark, {1: 7, 2: 4}).where(F.col("s").isNotNull())
    out = stratified_split(df, "s", KEYS, seed=42)
    sizes = Counter((r["s"], r["split"]) for r in out.collect())
    assert sizes == {(1, "train"): 5, (1, "test"): 2, (2, "train"): 3, (2, "test"): 1}


def test_split_largest_remainder_and_ties(spark):
    # N = 10, test = 2, train 8: base 3*8 div 10 = 2 (remainder 4) for each of three
    # strata of 3 rows, 1*8 div 10 = 0 (remainder 8) for the one-row stratum. The 2 train
    # rows left go to the largest remainders: the one-row stratum, then the lowest of the
    # three tied strata.
    counts = spark.createDataFrame([(1, 3), (2, 3), (3, 3), (4, 1)], "s int, rows bigint")
    got = {r["s"]: r["quota"] for r in split_quotas(counts, [], "s", 0.2).collect()}
    assert got == {1: 3, 2: 2, 3: 2, 4: 1}
    assert sum(got.values()) == 8


def test_split_is_disjoint_complete_and_repeatable(spark):
    df = _rows(spark, {1: 123, 2: 57, 3: 1}).where(F.col("s").isNotNull())
    a = {(r["k"], r["split"]) for r in stratified_split(df, "s", KEYS, seed=42).collect()}
    b = {(r["k"], r["split"]) for r in stratified_split(df.repartition(5), "s", KEYS, seed=42).collect()}
    assert a == b
    assert len(a) == 181
    test_rows = sum(1 for _, s in a if s == "test")
    assert test_rows == 37  # ceil(0.2 * 181)


def test_split_within_groups(spark):
    rows = [(g * 1000 + i, g, i % 3) for g in (1, 2) for i in range(10 * g)]
    df = spark.createDataFrame(rows, "k bigint, g int, s int")
    out = stratified_split(df, "s", KEYS, seed=1, group_cols=["g"]).collect()
    tests = Counter(r["g"] for r in out if r["split"] == "test")
    assert tests == {1: 2, 2: 4}


@pytest.mark.parametrize("bucket_rows", [1, 16])
@pytest.mark.parametrize("keep_unselected", [False, True])
def test_distributed_path_equals_planned_path(spark, bucket_rows, keep_unselected):
    """Above the planned-strata bound every per-stratum table stays distributed; the rows
    marked are the same."""
    df = _rows(spark, {1: 50, 2: 3, 3: 1, 4: 200}, dup_keys={5, 7, 60})
    quotas = SM.quota_table(spark, "s", {1: 10, 2: 3, 3: 5, 4: 37, 5: 4})

    def marked(limit):
        out = SM.mark_first_per_stratum(df, ["s"], quotas, KEYS, 42, "sample", bucket_rows,
                                        keep_unselected=keep_unselected,
                                        max_planned_strata=limit)
        return Counter(tuple(r) for r in out.collect())

    planned, distributed = marked(100), marked(1)
    assert planned == distributed
    if not keep_unselected:
        assert planned == _brute_force(df, {1: 10, 2: 3, 3: 5, 4: 37}, 42)


def test_whole_number_quota_drops_null_strata(spark):
    df = _rows(spark, {1: 30, 2: 2})
    for limit in (100, 1):
        got = Counter(r["s"] for r in SM.mark_first_per_stratum(
            df, ["s"], 5, KEYS, 3, "sample", 4, max_planned_strata=limit).collect())
        assert got == {1: 5, 2: 2}


def test_split_distributed_path_matches(spark):
    df = _rows(spark, {1: 123, 2: 57, 3: 1}).where(F.col("s").isNotNull())
    counts = df.groupBy("s").agg(F.count(F.lit(1)).alias("rows"))
    quotas = split_quotas(counts, [], "s", 0.2)
    a = SM.mark_first_per_stratum(df, ["s"], quotas, KEYS, 42, "split", 8,
                                  keep_unselected=True, sizes_in_quotas=True)
    b = SM.mark_first_per_stratum(df, ["s"], quotas, KEYS, 42, "split", 8,
                                  keep_unselected=True, sizes_in_quotas=True,
                                  max_planned_strata=1)
    assert Counter(tuple(r) for r in a.collect()) == Counter(tuple(r) for r in b.collect())
    assert sum(1 for r in a.collect() if not r["selected"]) == 37


def test_strata_within_quota_are_taken_without_ranking(spark):
    """When every stratum fits its quota, selection is one broadcast join: no hash, no
    window, and every row of a listed stratum comes back."""
    df = _rows(spark, {1: 30, 2: 7})
    out = SM.stratified_quota_sample(df, "s", {1: 100, 2: 100, 3: 5}, KEYS, 42)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "xxhash64" not in plan and "Window" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert Counter(r["s"] for r in out.collect()) == {1: 30, 2: 7}
