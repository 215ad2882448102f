-- Total of each indicator flag and edge-case row counts over the cohort.
WITH
-- include: cohort_rows
, m AS (SELECT
    count(*) FILTER (WHERE binary_recovery = 1) AS binary_recovery,
    count(*) FILTER (WHERE binary_full_time_employment_status = 1) AS binary_full_time_employment_status,
    count(*) FILTER (WHERE binary_unemployment_status = 1) AS binary_unemployment_status,
    count(*) FILTER (WHERE binary_benefits_status = 1) AS binary_benefits_status,
    count(*) FILTER (WHERE binary_job_seeker_allowance_status = 1) AS binary_job_seeker_allowance_status,
    count(*) FILTER (WHERE binary_selfemployment_status = 1) AS binary_selfemployment_status,
    count(*) FILTER (WHERE binary_sickpay_status = 1) AS binary_sickpay_status,
    count(*) FILTER (WHERE binary_partime_status = 1) AS binary_partime_status,
    count(*) FILTER (WHERE six_or_more_treatment_sessions = 1) AS six_or_more_treatment_sessions,
    count(*) FILTER (WHERE six_week_wait = 1) AS six_week_wait,
    count(*) FILTER (WHERE Age_RP_StartDate = 18) AS age_18,
    count(*) FILTER (WHERE Gender = 'X') AS gender_X,
    count(*) FILTER (WHERE days_passed = 42) AS wait_42,
    count(*) FILTER (WHERE days_passed = 43) AS wait_43,
    count(*) FILTER (WHERE days_passed < 0) AS wait_negative,
    count(*) FILTER (WHERE days_passed IS NULL) AS wait_unknown,
    count(*) FILTER (WHERE EmployStatus = 'ZZ') AS status_ZZ,
    count(*) FILTER (WHERE employment_id IS NULL) AS no_employment,
    count(*) FILTER (WHERE binary_full_time_employment_status = 1
                       AND binary_unemployment_status = 1) AS full_time_and_unemployed
  FROM enriched)
SELECT measure, CAST(rows AS BIGINT) AS rows FROM m UNPIVOT (rows FOR measure IN (COLUMNS(*)))
