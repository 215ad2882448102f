-- Ethnic group, gender group and age band of each cohort row.
WITH
-- include: cohort_rows
SELECT referral_record, index_record, employment_id, Ethnicity, gender_groups, age_groups
FROM enriched
