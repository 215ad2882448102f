"""Access, factor and intake jobs: independent NumPy calculations and rows made up for the tests."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from outcomelab.config import StudyConfig
from outcomelab.operators.cohort import LABEL, PREDICTORS
from outcomelab.operators.logit import ModelFitError
from outcomelab.operators.versions import join_people
from outcomelab.plans import access as A
from outcomelab.plans import factors as X
from outcomelab.plans import intake as I
from outcomelab.plans.models import model_rows
from outcomelab.sources import schemas as S
from outcomelab.sources.tables import load_sources
from tests.test_pathways import UNKNOWN_PERSON, referral
from tests.test_robustness import SEVEN, fit, scaled


@pytest.fixture(scope="module")
def cohort(spark, sf001):
    return model_rows(spark, sf001).select(LABEL, *PREDICTORS).toPandas()


@pytest.fixture(scope="module")
def latest(spark, sf001):
    """Current referrals with their patient's latest records, put together in pandas."""
    src = load_sources(spark, sf001)
    r, i, e = (t.toPandas() for t in (src.referrals, src.index, src.employment))
    r = r.sort_values(["ReportingPeriodEndDate", "RecordNumber"]).groupby("ReferralID").tail(1)
    i = i.sort_values("RecordNumber").groupby("LocalPatientID").tail(1).drop(columns="RecordNumber")
    e = e.sort_values("EmploymentID").groupby("LocalPatientID").tail(1)
    return r.merge(i, "left", "LocalPatientID").merge(e, "left", "LocalPatientID")


def decile(rows):
    return np.trunc(pd.to_numeric(rows["IndicesOfDeprivationDecile"], errors="coerce"))


def characteristics(rows):
    status, hours = rows["EmployStatus"], rows["WeekHoursWorked"]
    part_time = ~status.isin(["01", "02", "08"]) & hours.isin(["02", "03", "04"])
    cleaned = hours.mask(status == "01", "01").mask(status.isin(["02", "08"]), "98").mask(part_time, "part")
    status = status.fillna("01").str.replace("ZZ", "01")
    return np.column_stack([
        decile(rows), (status == "01") | (cleaned == "01"),
        (status == "02") | (cleaned == "98"), (rows["BenefitRecInd"] == "Y") | (rows["UCInd"] == "Y"),
        rows["JSAInd"] == "Y", rows["SelfEmployInd"] == "Y", (rows["SSPInd"] == "Y") | (status == "04")]).astype(float)


def with_decile(rows):
    return rows[decile(rows).between(1, 10)]


def test_access_models(spark, sf001, latest):
    rows = with_decile(latest[latest["ServDischDate"].notna()])
    age, ethnic = rows["Age_RP_StartDate"], rows["EthnicCategory"]
    bands = {"<18": age < 18, "18-30": age.between(18, 30), "50-70": age.between(51, 70), "+70": age > 70,
             "Not_known": age.isna()}
    letters = {"Mixed": "DEFG", "Asian": "HJKL", "Black": "MNP", "Other": "RS"}
    groups = {f"age_groups={k}": v for k, v in bands.items()}
    gender = pd.to_numeric(rows["Gender"], errors="coerce")
    groups |= {"gender_groups=Female": gender == 2, "gender_groups=Not_known": ~gender.isin([1, 2])}
    groups |= {f"Ethnicity={k}": ethnic.isin(list(v)) for k, v in letters.items()}
    groups["Ethnicity=Not_known"] = ~ethnic.isin(list("ABCDEFGHJKLMNPRS"))
    groups = {k: v for k, v in groups.items() if v.any()}
    x = np.column_stack([np.ones(len(rows)), characteristics(rows), *groups.values()]).astype(float)
    wait = (np.array(rows["TherapySession_FirstDate"], "datetime64[D]")
            - np.array(rows["ReferralRequestReceivedDate"], "datetime64[D]"))
    met = {"started": rows["TherapySession_FirstDate"].notna(),
           "within_six_weeks": ~np.isnat(wait) & (wait <= np.timedelta64(42, "D")),
           "completed": rows["CompletedTreatment_Flag"].eq(True)}
    got = A.access_models(spark, sf001).collect()
    assert {r["outcome"] for r in got} == set(met)
    assert any(r["error"] is None for r in got)
    for outcome, y in met.items():
        own = {r["term"]: r for r in got if r["outcome"] == outcome}
        assert all(r["n_obs"] == len(rows) for r in own.values())
        if None in own:  # the outcome has no unique model
            assert len(own) == 1 and own[None]["error"]
            continue
        b, covariance, _ = fit(x, np.asarray(y, float))
        assert set(own) == {*SEVEN, *groups}
        for k, term in enumerate([*SEVEN, *groups], 1):
            assert own[term]["odds_ratio"] == pytest.approx(np.exp(b[k]), rel=1e-6)
            assert own[term]["std_error"] == pytest.approx(np.sqrt(covariance[k, k]), rel=1e-6)


def test_access_models_without_rows(spark, sf001):
    got = A.access_models(spark, sf001, StudyConfig(deciles=(99,))).collect()
    assert [(r["outcome"], r["term"], r["n_obs"]) for r in got] == [(o, None, 0) for o in A.OUTCOMES]
    assert all("empty input" in r["error"] for r in got)


def test_forecast(spark, sf001, cohort, latest):
    rows = latest[latest["ServDischDate"].isna() & latest["Caseness_Flag"].eq(True)]
    got = {r["ReferralID"]: r for r in A.open_referral_forecast(spark, sf001).collect()}
    assert set(got) == set(rows["ReferralID"])
    x, _ = scaled(cohort, cohort, SEVEN)
    b, _, _ = fit(x, cohort[LABEL].to_numpy(float))
    low, span = cohort[SEVEN].min().to_numpy(float), np.ptp(cohort[SEVEN].to_numpy(float), axis=0)
    known = with_decile(rows)
    p = 1 / (1 + np.exp(-((characteristics(known) - low) / span) @ b))
    expected = dict(zip(known["ReferralID"], p))
    for number, r in got.items():
        assert r["probability"] == (pytest.approx(expected[number]) if number in expected else None)


def test_hot_patients_and_missing_ids_are_dealt_out(spark):
    rows = spark.range(4000).select(F.col("id").alias("key"), F.when(F.col("id") % 4 > 1, 7).when(
        F.col("id") % 4 == 1, F.col("id")).cast("long").alias("LocalPatientID"))
    patients = spark.range(2000).select(F.col("id").alias("LocalPatientID"), (F.col("id") * 2).alias("double"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold"), spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = join_people(rows, patients, [7], "key").withColumn("at", F.spark_partition_id()).toPandas()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before[0])
        spark.conf.set("spark.sql.adaptive.enabled", before[1])
    assert len(got) == 4000 and got["at"].value_counts().max() < 1500
    assert (got["double"].notna() == (got["LocalPatientID"] < 2000)).all()
    assert (got["double"].dropna() == 2 * got["LocalPatientID"][got["double"].notna()]).all()


def test_interactions(spark, sf001, cohort):
    x, _ = scaled(cohort, cohort, list(PREDICTORS))
    y, together = cohort[LABEL].to_numpy(float), np.corrcoef(x.T)
    got = X.factor_interactions(spark, sf001).collect()
    assert len({(r["factor_a"], r["factor_b"]) for r in got}) == 36
    assert any(r["error"] is None for r in got)
    for r in got:
        i, j = PREDICTORS.index(r["factor_a"]), PREDICTORS.index(r["factor_b"])
        assert i < j and r["correlation"] == pytest.approx(together[i, j])
        product = x[:, i] * x[:, j]
        if r["error"]:
            assert r["interaction"] is None and r["std_error"] is None
            continue
        b, covariance, _ = fit(np.column_stack([np.ones(len(x)), x, product]), y)
        assert r["interaction"] == pytest.approx(b[-1], abs=1e-6)
        assert r["std_error"] == pytest.approx(np.sqrt(covariance[-1, -1]), abs=1e-6)


def test_interactions_with_a_constant_factor(spark, sf001):
    got = X.factor_interactions(spark, sf001, StudyConfig(deciles=(3,))).collect()
    assert len(got) == 36 and all("constant predictor" in r["error"] for r in got)
    assert all((r["correlation"] is None) == (r["factor_a"] == "indices_converted") for r in got)


def test_gap_is_explained_in_full(spark, sf001, cohort):
    factors = [p for p in PREDICTORS if p != "indices_converted"]
    less = (cohort["indices_converted"] > 5).to_numpy()
    x = np.column_stack([np.ones(len(cohort)), cohort[factors], less]).astype(float)
    effects = np.linalg.lstsq(x, cohort[LABEL].to_numpy(float), rcond=None)[0][1:]
    got = {r["factor"]: r for r in X.deprivation_gap_explained(spark, sf001).collect()}
    assert list(got) == [*factors, "unexplained"]
    for name, effect in zip(got, effects):
        assert got[name]["effect"] == pytest.approx(effect, abs=1e-9)
    for name in factors:
        assert got[name]["share_more"] == pytest.approx(cohort[name][~less].mean())
        assert got[name]["share_less"] == pytest.approx(cohort[name][less].mean())
    gap = cohort[LABEL][less].mean() - cohort[LABEL][~less].mean()
    assert sum(r["contribution"] for r in got.values()) == pytest.approx(gap, abs=1e-12)


def test_gap_needs_both_halves(spark, sf001):
    with pytest.raises(ModelFitError, match="less deprived half"):
        X.deprivation_gap_explained(spark, sf001, StudyConfig(deciles=(1, 2)))


def test_least_squares_names_collinear_terms():
    x = np.array([[1, 0, 1, 1], [1, 1, 0, 0], [1, 0, 1, 0], [1, 1, 0, 1]], float)
    with pytest.raises(ModelFitError, match="collinear predictors: a, b"):
        X.least_squares(x.T @ x, ["a", "b"])


def test_small_counts_are_hidden(spark, tmp_path):
    rows = [referral(n, n, 1 if n < 9 else 2, "2021-01-01", "2021-06-01", first="2021-01-20" if n < 3 else None,
                     recovered=n < 8) for n in range(1, 13)]
    spark.createDataFrame(rows, S.REFERRAL_SCHEMA).write.parquet(f"{tmp_path}/referral_data.parquet")
    spark.createDataFrame([(1, 1, "A", "3", 40, "1", "A")], S.INDEX_SCHEMA).write.parquet(
        f"{tmp_path}/master_patient_index.parquet")
    got = {tuple(r)[:5]: tuple(r)[5:] for r in A.publishable_outcomes(spark, str(tmp_path)).collect()}
    assert len(got) == 63  # 32 for each of the two combinations, of which they share one
    assert got[("All",) * 5] == (10, None, 5, 0.5)
    assert got["A", "3", "Male", "30-50", "White"] == (10, None, 5, 0.5)
    assert got[("Not_known",) * 5] == (None, 0, 0, None)


def test_intake(spark, tmp_path):
    patients = [(1, 1, "A", "3", 40, "1", "A"), (2, UNKNOWN_PERSON, "A", None, None, None, None)]
    rows = [referral(1, 1, 1, "2022-01-01", "2022-06-30", first="2022-01-01"),
            referral(1, 1, 1, "2022-01-01", "2022-06-30", first="2022-01-01"),
            referral(2, 1, 1, None, None), referral(3, 3, None, None, None),
            referral(4, 4, UNKNOWN_PERSON, "1900-01-01", "2022-07-01", first="1899-12-31"),
            referral(4, 4, UNKNOWN_PERSON, "1900-01-01", "2022-07-01", first="1899-12-31"),
            referral(5, 5, 8, "2022-01-01", "2022-02-01"), referral(6, 6, 1, "2022-02-01", "2022-01-01")]
    spark.createDataFrame(rows, S.REFERRAL_SCHEMA).write.parquet(f"{tmp_path}/referral_data.parquet")
    spark.createDataFrame(patients, S.INDEX_SCHEMA).write.parquet(f"{tmp_path}/master_patient_index.parquet")
    got = I.referral_intake(spark, str(tmp_path), "intake_accepted", "intake_set_aside").collect()
    assert sorted(tuple(r) for r in got) == [
        (3, 3, ["unknown_patient"]),
        (4, 4, ["unknown_patient", "default_date", "dates_out_of_order", "after_return"]),
        (5, 5, ["unknown_patient"]), (6, 6, ["dates_out_of_order"])]
    accepted = spark.table("intake_accepted")
    assert sorted(tuple(r) for r in accepted.collect()) == sorted(set(rows[:3]))
    assert accepted.columns == S.REFERRAL_SCHEMA.names
    assert spark.table("intake_set_aside").columns == [*S.REFERRAL_SCHEMA.names, "reasons"]
