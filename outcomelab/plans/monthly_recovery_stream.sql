-- Cohort rows and recoveries per discharge month (the streaming result once all rows arrived).
WITH
-- include: cohort_rows
SELECT CAST(date_trunc('month', ServDischDate) AS DATE) AS month, count(*) AS rows,
       CAST(sum(binary_recovery) AS BIGINT) AS recovered,
       CAST(sum(binary_recovery) AS DOUBLE) / count(*) AS recovery_rate
FROM enriched GROUP BY 1
