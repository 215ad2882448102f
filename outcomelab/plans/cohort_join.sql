-- Row ids of every referral x index x employment row of the cohort join.
WITH
-- include: cohort_rows
SELECT referral_record, index_record, employment_id FROM joined
