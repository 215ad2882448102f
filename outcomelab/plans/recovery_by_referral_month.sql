-- Cohort rows, recoveries and recovery rate per provider and referral month.
WITH
-- include: cohort_rows
SELECT OrgID_Provider, CAST(date_trunc('month', ReferralRequestReceivedDate) AS DATE) AS month,
       count(*) AS rows, CAST(sum(binary_recovery) AS BIGINT) AS recovered,
       CAST(sum(binary_recovery) AS DOUBLE) / count(*) AS recovery_rate
FROM enriched GROUP BY 1, 2
