-- Row ids of the cohort rows of the all-All segment (every cohort row).
WITH
-- include: cohort_rows
SELECT referral_record, index_record, employment_id FROM enriched
