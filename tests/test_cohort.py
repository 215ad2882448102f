"""Cohort join and filter semantics on hand-built rows, and every deterministic job
against its reference SQL on the generated tables."""

import datetime as dt
import os

import pytest

from outcomelab.config import StudyConfig
from outcomelab.operators import cohort as C
from outcomelab.plans import access as PA
from outcomelab.plans import cohort as PC
from outcomelab.plans import intake as PI
from outcomelab.plans import pathways as PW
from outcomelab.plans import reconcile as PR
from outcomelab.plans import reports as PP
from outcomelab.plans import robustness as PB
from outcomelab.plans.reference_sql import available, reference_sql
from outcomelab.sources import schemas as S
from outcomelab.sources.tables import Sources, SchemaMismatchError, read_source
from outcomelab.streaming import streams as ST
from tests.support import compare


def _sources(spark, referrals, index, employment):
    return Sources(spark.createDataFrame(referrals, S.REFERRAL_SCHEMA),
                   spark.createDataFrame(index, S.INDEX_SCHEMA),
                   spark.createDataFrame(employment, S.EMPLOYMENT_SCHEMA))


def _ref(rec, pid, disch=dt.date(2021, 6, 1)):
    return (rec, rec, pid, dt.date(2021, 6, 30), disch, dt.date(2021, 1, 1),
            dt.date(2021, 2, 1), True, True, True, "Depression", 8)


def _idx(rec, pid, org="ZP001", decile="5"):
    return (rec, pid, org, decile, 40, "1", "A")


def _emp(eid, pid):
    return (eid, pid, "01", "01", "N", "N", "N", "N", "N")


def test_join_fanout_and_unmatched(spark):
    src = _sources(
        spark,
        referrals=[_ref(1, 10), _ref(2, 20), _ref(3, None), _ref(4, 40), _ref(4, 40)],
        index=[_idx(100, 10), _idx(200, 40)],
        employment=[_emp(1000, 10), _emp(1001, 10), _emp(2000, 20)])
    got = sorted(tuple(r) for r in C.cohort_join(src).select(*C.ROW_KEY).collect())
    # Employment rows of patient 20 never appear: the patient has no index row.
    # The repeated referral row 4 gives two rows; a NULL patient id matches nothing.
    assert got == sorted([(1, 100, 1000), (1, 100, 1001), (2, None, None), (3, None, None),
                          (4, 200, None), (4, 200, None)])


def test_discharge_period_bounds(spark):
    dates = [dt.date(2021, 1, 1), dt.date(2021, 12, 31), dt.date(2020, 12, 31),
             dt.date(2022, 1, 1), None]
    src = _sources(spark, [_ref(i, 10, d) for i, d in enumerate(dates)], [_idx(100, 10)], [])
    kept = C.cohort_filter(C.cohort_join(src), StudyConfig()).select("referral_record").collect()
    assert sorted(r[0] for r in kept) == [0, 1]


def test_provider_and_decile_rules_are_exact(spark):
    src = _sources(spark, [_ref(1, 1), _ref(2, 2), _ref(3, 3), _ref(4, 4)],
                   [_idx(1, 1), _idx(2, 2, org="zp001"), _idx(3, 3, org="ZP001 "),
                    _idx(4, 4, decile=None)], [])
    kept = C.cohort_filter(C.cohort_join(src), StudyConfig()).select("referral_record").collect()
    assert [r[0] for r in kept] == [1]


def test_schema_check_names_the_table(spark, tmp_path):
    bad = spark.createDataFrame([(1, "x")], "RecordNumber bigint, LocalPatientID string")
    bad.write.parquet(str(tmp_path / "master_patient_index.parquet"))
    with pytest.raises(SchemaMismatchError, match="master_patient_index"):
        read_source(spark, str(tmp_path), S.PATIENT_INDEX)


def test_case_insensitive_columns_and_extra_columns(spark, tmp_path):
    df = spark.createDataFrame([(1, 2, "ZP001", "3", 40, "1", "A", "extra")],
                               "recordnumber bigint, LOCALPATIENTID bigint, OrgID_Provider string, "
                               "IndicesOfDeprivationDecile string, Age_RP_StartDate int, "
                               "Gender string, EthnicCategory string, Other string")
    df.write.parquet(str(tmp_path / "master_patient_index.parquet"))
    got = read_source(spark, str(tmp_path), S.PATIENT_INDEX)
    assert got.columns == [f.name for f in S.INDEX_SCHEMA.fields]


def test_read_source_tables_report(spark, sf001):
    rows = {r["table_name"]: r for r in PC.read_source_tables(spark, sf001).collect()}
    assert set(rows) == set(S.STUDY_SOURCES)
    assert all(r["schema_ok"] and r["missing_columns"] == [] for r in rows.values())


JOBS = {}
for module in (PC, PP, PR, PW, PB, PA, PI):
    for name in available():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)
JOBS["monthly_recovery_stream"] = ST.monthly_recovery_stream
JOBS["six_week_wait_stream"] = ST.six_week_wait_stream


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, sf001, name):
    ok, msg = compare(spark, JOBS[name], reference_sql(name), sf001)
    assert ok, msg


ODD_JOBS = ["cohort_features", "cohort_funnel_counts", "provider_cohort_funnel",
            "flag_totals", "recovery_by_demographic_group", "provider_outcomes",
            "dq_dashboard_providers", "duplicate_record_report", "join_fanout_report",
            "index_change_log", "code_value_profile", "segment_sizes", "provider_completeness",
            "employment_change", "return_after_discharge", "waiting_list_by_month",
            "treatment_pathway_by_group", "publishable_outcomes", "referral_intake"]


@pytest.mark.parametrize("name", ODD_JOBS)
def test_job_matches_reference_sql_on_odd_rows(spark, data_dir, name):
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    ok, msg = compare(spark, JOBS[name], reference_sql(name), odd)
    assert ok, msg


def test_stream_matches_batch(spark, sf001):
    batch = PC.cohort_features(spark, sf001)
    streamed = ST.cohort_features_stream(spark, sf001)
    assert batch.exceptAll(streamed).count() == 0
    assert streamed.exceptAll(batch).count() == 0


def test_provider_funnel_sums_to_the_funnel(spark, sf001):
    """Summed over providers (NULL included), every stage equals the overall funnel."""
    overall = {r["stage"]: r["rows"] for r in PC.cohort_funnel_counts(spark, sf001).collect()}
    per_provider = PC.provider_cohort_funnel(spark, sf001).collect()
    for stage in ("joined", "discharged_2021", "completed_caseness", "listed_providers",
                  "cohort", "recovered"):
        assert sum(r[stage] for r in per_provider) == overall[stage]
    assert overall["joined"] == PC.cohort_join(spark, sf001).count()
