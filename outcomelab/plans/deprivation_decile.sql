-- The deprivation decile of each cohort row as a whole number.
WITH
-- include: cohort_rows
SELECT referral_record, index_record, employment_id, indices_converted FROM enriched
