-- Per decile 1-10, the share of cohort rows carrying each employment indicator.
WITH
-- include: cohort_rows
, long AS (
  SELECT indices_converted AS decile, flag, flagged
  FROM enriched UNPIVOT (flagged FOR flag IN (
    binary_full_time_employment_status, binary_unemployment_status, binary_benefits_status,
    binary_job_seeker_allowance_status, binary_selfemployment_status, binary_sickpay_status,
    binary_partime_status))
  WHERE indices_converted BETWEEN 1 AND 10
)
SELECT decile, flag, count(*) AS rows, CAST(sum(flagged) AS BIGINT) AS flagged,
       CAST(sum(flagged) AS DOUBLE) / count(*) AS share
FROM long GROUP BY decile, flag
