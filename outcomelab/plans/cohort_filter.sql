-- Row ids of the joined rows that pass the cohort rules.
WITH
-- include: cohort_rows
SELECT referral_record, index_record, employment_id FROM cohort
