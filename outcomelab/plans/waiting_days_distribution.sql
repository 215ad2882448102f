-- Cohort rows per whole week of wait, with recovery rate.
WITH
-- include: cohort_rows
SELECT CAST(floor(days_passed / 7.0) AS INTEGER) AS week, count(*) AS rows,
       CAST(sum(binary_recovery) AS BIGINT) AS recovered,
       CAST(sum(binary_recovery) AS DOUBLE) / count(*) AS recovery_rate
FROM enriched GROUP BY 1
