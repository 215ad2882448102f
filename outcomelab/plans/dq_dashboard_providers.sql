-- Providers with at least 85% valid employment status over 2021's monthly returns.
-- A provider's latest return of a month replaces earlier ones, even when its counts are NULL.
WITH ranked AS (
  SELECT OrgID_Provider, ReportingPeriodEndDate, records.patients AS patients,
         employment.status_valid AS valid,
         row_number() OVER (PARTITION BY OrgID_Provider, ReportingPeriodEndDate
                            ORDER BY submitted_at DESC) AS pos
  FROM dq_returns WHERE year(ReportingPeriodEndDate) = 2021
), latest AS (SELECT * FROM ranked WHERE pos = 1)
SELECT OrgID_Provider, count(*) AS months, CAST(coalesce(sum(patients), 0) AS BIGINT) AS patients,
       CAST(coalesce(sum(coalesce(valid, 0)), 0) AS BIGINT) AS valid,
       CAST(coalesce(sum(coalesce(valid, 0)), 0) AS DOUBLE) / nullif(sum(patients), 0) AS completeness
FROM latest GROUP BY OrgID_Provider
HAVING CAST(coalesce(sum(coalesce(valid, 0)), 0) AS DOUBLE) / nullif(sum(patients), 0) >= 0.85
