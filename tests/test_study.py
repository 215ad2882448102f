"""Segment study, approximate reports and the sample-based estimate."""

import math

import pytest
from pyspark.sql import functions as F

from outcomelab.operators.logit import ModelFitError
from outcomelab.operators.segments import Segment, all_segments
from outcomelab.plans import cohort as PC
from outcomelab.plans import reports as PP
from outcomelab.plans import study as ST


def test_segment_study_laws(spark, sf001):
    rows = ST.segment_study(spark, sf001, Segment(symptom="Depression")).collect()
    assert [r["variant"] for r in rows] == ["without_treatment", "with_treatment"]
    sample = ST.load_or_create_sample(spark, sf001, Segment(symptom="Depression"))
    n = sample.count()
    for r in rows:
        assert r["n_train"] + r["n_test"] == n
        assert r["tn"] + r["fp"] + r["fn"] + r["tp"] == r["n_test"]
        assert len(r["coefficients"]) == len(r["predictors"]) == len(r["std_errors"])
    assert len(rows[0]["predictors"]) == 7 and len(rows[1]["predictors"]) == 9


def test_empty_segment_fails_with_cause(spark, sf0001):
    sizes = {tuple(r[:4]): r["sample_rows"] for r in PP.segment_sizes(spark, sf0001).collect()}
    empty = next(s for s in all_segments() if sizes[s.as_tuple()] == 0)
    with pytest.raises(ModelFitError, match="empty input"):
        ST.model_comparison(spark, sf0001, empty)


def test_segment_sample_counts(spark, sf001):
    seg = Segment(gender="Female")
    sample = ST.segment_sample(spark, sf001, seg)
    got = {r[0]: r[1] for r in sample.groupBy("indices_converted").count().collect()}
    rows = PC.cohort_base(spark, sf001).where(seg.predicate())
    want = {r[0]: min(r[1], 50_000) for r in
            rows.where(F.col("indices_converted").between(1, 10))
            .groupBy("indices_converted").count().collect()}
    assert got == want


def test_small_quota_estimate_within_bound(spark, sf001):
    cfg = ST.DEFAULT.with_(sample_total=1000)  # quota 100 per decile, so strata are sampled
    est = {r["decile"]: r for r in ST.sample_recovery_estimate(spark, sf001, cfg).collect()}
    exact = {r["indices_converted"]: r["recovery_rate"]
             for r in PC.recovery_rate_by_decile(spark, sf001).collect()}
    for d in range(1, 11):
        m = est[d]["sampled_rows"]
        assert m == min(100, est[d]["cohort_rows"])
        assert abs(est[d]["estimate"] - exact[d]) <= 4 * math.sqrt(0.25 / m)


def test_approx_distinct_patients_within_five_percent(spark, sf001):
    from outcomelab.sources.tables import load_sources
    src = load_sources(spark, sf001)
    joined = src.referrals.join(src.index, "LocalPatientID").groupBy("OrgID_Provider").agg(
        F.count_distinct("LocalPatientID"), F.count(F.lit(1))).collect()
    exact = {r[0]: r[1] for r in joined}
    rows = {r[0]: r[2] for r in joined}
    for r in PP.approx_distinct_patients(spark, sf001).collect():
        assert r["referral_rows"] == rows[r["OrgID_Provider"]]
        e = exact[r["OrgID_Provider"]]
        assert abs(r["patients"] - e) <= 0.05 * e
        if e == 1:
            assert r["patients"] == 1


def test_approx_wait_quantiles_rank_error(spark, sf001):
    waits = {}
    for r in PC.cohort_base(spark, sf001).where("days_passed IS NOT NULL") \
            .select("OrgID_Provider", "days_passed").collect():
        waits.setdefault(r[0], []).append(r[1])
    for r in PP.approx_wait_quantiles(spark, sf001).collect():
        vals = sorted(waits[r["OrgID_Provider"]])
        n = len(vals)
        assert r["n"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            lo = sum(1 for v in vals if v < r[col]) + 1
            hi = sum(1 for v in vals if v <= r[col])
            assert lo <= q * n + 0.01 * n + 1 and hi >= q * n - 0.01 * n


def test_all_segment_samples_equal_direct_and_single_segment_draws(spark, sf001):
    """With a quota small enough that cells are cut, the all-segment sample equals the
    direct draw over every expanded row, and each segment's rows equal its own sample."""
    from collections import Counter

    from outcomelab.config import StudyConfig
    from outcomelab.operators import sampling as SM
    from outcomelab.operators.cohort import FEATURE_COLUMNS, ROW_KEY
    from outcomelab.operators.segments import SEGMENT_COLS, segment_memberships

    cfg = StudyConfig(sample_total=40)  # quota 4 per decile
    rows = ST.segment_memberships_base(spark, sf001, cfg)
    seg = list(SEGMENT_COLS)
    got = ST.all_segment_samples(rows, cfg).select(*seg, *FEATURE_COLUMNS)
    direct = SM.mark_first_per_stratum(
        segment_memberships(rows).select(*seg, *FEATURE_COLUMNS), seg + ["indices_converted"],
        cfg.decile_quota, ROW_KEY, cfg.seed, "sample")
    got_rows = Counter(tuple(r) for r in got.collect())
    assert got_rows == Counter(tuple(r) for r in direct.collect())
    assert max(Counter(r[:5] for r in got_rows.elements()).values()) == 4
    base = PC.cohort_base(spark, sf001, cfg)
    for segment in (Segment(), Segment(symptom="Depression", gender="Female"),
                    Segment(age="30-50", ethnicity="White")):
        own = Counter(tuple(r) for r in ST.segment_sample_of(base, segment, cfg).collect())
        mine = Counter(r[4:] for r in got_rows.elements() if r[:4] == segment.as_tuple())
        assert own == mine and sum(own.values()) > 0


def test_model_comparison_equals_independent_fits(spark, sf001):
    """Both variants equal NumPy fits on the split's train rows, scored on its test rows."""
    import numpy as np

    from outcomelab.config import DEFAULT as cfg
    from outcomelab.operators.cohort import FEATURE_COLUMNS, LABEL, ROW_KEY
    from outcomelab.operators.split import stratified_split
    from outcomelab.plans.models import predictors

    sample = ST.segment_sample(spark, sf001, Segment(gender="Female"))
    got = {r["variant"]: r for r in ST.model_comparison_of(sample).collect()}
    split = stratified_split(sample.select(*FEATURE_COLUMNS), "indices_converted", ROW_KEY,
                             cfg.seed, cfg.test_share).toPandas()
    train, test = split[split["split"] == "train"], split[split["split"] == "test"]
    for variant, with_treatment in ST.VARIANTS:
        feats = predictors(with_treatment)
        x = train[feats].to_numpy(dtype=float)
        lo, hi = x.min(0), x.max(0)
        span = np.where(hi == lo, 1.0, hi - lo)
        y = train[LABEL].to_numpy(dtype=float)
        b = np.zeros(len(feats))
        for _ in range(60):
            p = 1 / (1 + np.exp(-((x - lo) / span) @ b))
            xs = (x - lo) / span
            b = b + np.linalg.solve((xs * (p * (1 - p))[:, None]).T @ xs, xs.T @ (y - p))
        r = got[variant]
        assert r["n_train"] == len(train) and r["n_test"] == len(test)
        assert np.allclose(r["coefficients"], b, atol=1e-8)
        pred = (1 / (1 + np.exp(-((test[feats].to_numpy(dtype=float) - lo) / span) @ b)) > 0.5)
        actual = test[LABEL].to_numpy() == 1
        assert r["tp"] == int(np.sum(pred & actual)) and r["tn"] == int(np.sum(~pred & ~actual))
        assert r["fp"] == int(np.sum(pred & ~actual)) and r["fn"] == int(np.sum(~pred & actual))


def test_all_segments_models_agree_with_the_single_segment_study(spark, sf001):
    """Every segment's sizes and cells add up, and the all-All segment equals the
    single-segment model comparison (same sample, same split draw, same fits)."""
    import numpy as np

    rows = ST.all_segments_models(spark, sf001).collect()
    assert len(rows) == 2 * len(all_segments())
    for r in rows:
        if r["error"] is None:
            assert r["tn"] + r["fp"] + r["fn"] + r["tp"] == r["n_test"]
            assert len(r["coefficients"]) == len(r["predictors"])
        else:
            assert r["coefficients"] is None and r["tn"] is None
    whole = {r["variant"]: r for r in rows if (r["symptom"], r["gender"], r["age"],
                                              r["ethnicity"]) == Segment().as_tuple()}
    single = {r["variant"]: r for r in ST.model_comparison(spark, sf001).collect()}
    for variant in ("without_treatment", "with_treatment"):
        a, b = whole[variant], single[variant]
        assert (a["n_train"], a["n_test"]) == (b["n_train"], b["n_test"])
        assert (a["tn"], a["fp"], a["fn"], a["tp"]) == (b["tn"], b["fp"], b["fn"], b["tp"])
        assert np.allclose(a["coefficients"], b["coefficients"], atol=1e-9)
        assert np.allclose(a["std_errors"], b["std_errors"], atol=1e-9)


def test_minmax_scale_uses_train_bounds_only(spark, sf001):
    """Train values land in [0, 1] with the train extremes at 0 and 1; test rows use the
    same bounds, unclipped; labels and split pass through."""
    from outcomelab.operators.cohort import PREDICTORS

    split = ST.stratified_split(spark, sf001).toPandas()
    scaled = ST.minmax_scale(spark, sf001).toPandas()
    key = ["referral_record", "index_record", "employment_id"]
    assert len(split) == len(scaled)
    # Exact copies share a row key; they are identical, so one of each is compared.
    merged = split.drop_duplicates(key + ["split"]).merge(
        scaled.drop_duplicates(key + ["split"]), on=key + ["split"], suffixes=("", "_s"))
    assert len(merged) == len(split.drop_duplicates(key + ["split"]))
    train = merged[merged["split"] == "train"]
    for c in PREDICTORS:
        lo, hi = train[c].min(), train[c].max()
        span = 1.0 if hi == lo else float(hi - lo)
        expected = (merged[c].astype(float) - lo) / span
        assert (abs(merged[f"{c}_s"] - expected) < 1e-12).all()
        assert train[f"{c}_s"].min() == 0.0
        assert train[f"{c}_s"].max() == (0.0 if hi == lo else 1.0)
    assert (merged["binary_recovery"] == merged["binary_recovery_s"]).all()


def _odd_dir(data_dir):
    import os

    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    return odd


def test_sampling_laws_on_odd_rows(spark, data_dir):
    """On tables with nulls, repeated rows and repeated keys: samples are sub-multisets
    of the feature table with exact per-decile sizes, and the split is exact."""
    from collections import Counter

    from outcomelab.config import StudyConfig

    odd = _odd_dir(data_dir)
    cfg = StudyConfig(sample_total=300)  # quota 30 per decile, so strata are cut
    features = Counter(tuple(r) for r in PC.cohort_features(spark, odd, cfg).collect())
    per_decile = Counter(r[4] for r in features.elements())
    sample = Counter(tuple(r) for r in ST.stratified_quota_sample(spark, odd, cfg).collect())
    assert not (sample - features)
    got = Counter(r[4] for r in sample.elements())
    assert got == {d: min(per_decile[d], 30) for d in cfg.deciles if per_decile[d]}
    proportional = Counter(tuple(r) for r in
                           ST.stratified_proportional_sample(spark, odd, 100, cfg).collect())
    assert not (proportional - features)
    total = sum(per_decile[d] for d in cfg.deciles)
    assert Counter(r[4] for r in proportional.elements()) == {
        d: per_decile[d] * 100 // total for d in cfg.deciles if per_decile[d] * 100 // total}
    top = Counter(tuple(r) for r in ST.random_top_n(spark, odd, 50, cfg).collect())
    assert sum(top.values()) == 50 and not (top - features)
    split = ST.stratified_split(spark, odd, Segment(), cfg).collect()
    n = len(split)
    assert sum(1 for r in split if r["split"] == "test") == math.ceil(0.2 * n)
