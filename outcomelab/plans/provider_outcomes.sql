-- Per provider: cohort size, recovery, six-week target, lower-median wait, sessions.
WITH
-- include: cohort_rows
SELECT OrgID_Provider, count(*) AS rows, CAST(sum(binary_recovery) AS BIGINT) AS recovered,
       CAST(sum(binary_recovery) AS DOUBLE) / count(*) AS recovery_rate,
       CAST(sum(six_week_wait) AS BIGINT) AS within_six_weeks,
       CAST(sum(six_week_wait) AS DOUBLE) / count(*) AS six_week_rate,
       CAST(quantile_disc(days_passed, 0.5) AS INTEGER) AS median_wait,
       avg(CareContact_Count) AS mean_sessions
FROM enriched GROUP BY OrgID_Provider
