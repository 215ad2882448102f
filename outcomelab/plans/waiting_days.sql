-- Wait in days from referral to first session, missing-date markers and six-week flag.
WITH
-- include: cohort_rows
SELECT referral_record, index_record, employment_id, referral_null, treatment_null,
       days_passed, six_week_wait
FROM enriched
