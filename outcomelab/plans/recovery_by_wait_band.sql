-- Cohort rows, recoveries and recovery rate per waiting band and deprivation decile.
WITH
-- include: cohort_rows
SELECT CASE WHEN days_passed IS NULL THEN 'unknown'
            WHEN floor(days_passed / 7.0) <= 2 THEN '0-2'
            WHEN floor(days_passed / 7.0) <= 6 THEN '3-6'
            WHEN floor(days_passed / 7.0) <= 18 THEN '7-18'
            ELSE 'over 18' END AS wait_band,
       indices_converted AS decile, count(*) AS rows,
       CAST(sum(binary_recovery) AS BIGINT) AS recovered,
       CAST(sum(binary_recovery) AS DOUBLE) / count(*) AS recovery_rate
FROM enriched GROUP BY 1, 2
