-- Six-week waiting-target counts per provider and referral month (final streaming result).
WITH
-- include: cohort_rows
SELECT OrgID_Provider, CAST(date_trunc('month', ReferralRequestReceivedDate) AS DATE) AS month,
       count(*) AS rows, count(days_passed) AS known_wait,
       CAST(sum(six_week_wait) AS BIGINT) AS within_six_weeks,
       CAST(sum(six_week_wait) AS DOUBLE) / count(*) AS rate
FROM enriched WHERE ReferralRequestReceivedDate IS NOT NULL GROUP BY 1, 2
