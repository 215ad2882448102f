-- Crude and stratified odds ratios of recovery per factor and confounder.
WITH
-- include: cohort_rows
, strata AS (
  UNPIVOT (SELECT row_number() OVER () AS id, binary_recovery,
             binary_full_time_employment_status, binary_unemployment_status, binary_benefits_status,
             binary_job_seeker_allowance_status, binary_selfemployment_status, binary_sickpay_status,
             six_or_more_treatment_sessions, six_week_wait,
             coalesce('=' || age_groups, '') AS age_groups, coalesce('=' || gender_groups, '') AS gender_groups,
             coalesce('=' || Ethnicity, '') AS Ethnicity,
             coalesce('=' || PrimaryPresentingComplaint, '') AS PrimaryPresentingComplaint,
             coalesce('=' || indices_converted, '') AS indices_converted,
             coalesce('=' || OrgID_Provider, '') AS OrgID_Provider FROM enriched)
  ON age_groups, gender_groups, Ethnicity, PrimaryPresentingComplaint, indices_converted, OrgID_Provider
  INTO NAME confounder VALUE stratum),
factors AS (
  UNPIVOT strata
  ON binary_full_time_employment_status, binary_unemployment_status, binary_benefits_status,
     binary_job_seeker_allowance_status, binary_selfemployment_status, binary_sickpay_status,
     six_or_more_treatment_sessions, six_week_wait
  INTO NAME factor VALUE present),
cells AS (
  SELECT factor, confounder, stratum, CAST(count(*) AS DOUBLE) AS n,
         count(*) FILTER (present = 1 AND binary_recovery = 1) AS a,
         count(*) FILTER (present = 1 AND binary_recovery = 0) AS b,
         count(*) FILTER (present = 0 AND binary_recovery = 1) AS c,
         count(*) FILTER (present = 0 AND binary_recovery = 0) AS d
  FROM factors GROUP BY ALL)
SELECT factor, confounder, count(*) AS strata,
       CAST(sum(a) * sum(d) AS DOUBLE) / nullif(sum(b) * sum(c), 0) AS crude_odds_ratio,
       sum(a * d / n) / nullif(sum(b * c / n), 0) AS adjusted_odds_ratio
FROM cells GROUP BY factor, confounder
