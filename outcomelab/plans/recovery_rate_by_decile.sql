-- Cohort rows, recoveries and recovery rate per deprivation decile value.
WITH
-- include: cohort_rows
SELECT indices_converted, count(*) AS rows, CAST(sum(binary_recovery) AS BIGINT) AS recovered,
       CAST(sum(binary_recovery) AS DOUBLE) / count(*) AS recovery_rate
FROM enriched GROUP BY indices_converted
