"""Plan shape: native expressions only, filters and column pruning reach the scans."""

from outcomelab.plans import cohort as PC


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cohort_plan_has_no_python_evaluation(spark, sf001):
    plan = _plan(PC.cohort_features(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_and_pruning_reach_the_scans(spark, sf001):
    plan = PC.cohort_features(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ServDischDate)" in plan
    assert "In(OrgID_Provider" in plan
    # The complaint text is not a feature, so the referral scan does not read it.
    referral_scan = [line for line in plan.splitlines()
                     if "ReadSchema" in line and "ServDischDate" in line]
    assert referral_scan and "PrimaryPresentingComplaint" not in referral_scan[0]
