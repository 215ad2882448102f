-- The model feature table.
WITH
-- include: cohort_rows
SELECT referral_record, index_record, employment_id, binary_recovery, indices_converted,
       binary_full_time_employment_status, binary_unemployment_status, binary_benefits_status,
       binary_job_seeker_allowance_status, binary_selfemployment_status, binary_sickpay_status,
       six_or_more_treatment_sessions, six_week_wait
FROM enriched
