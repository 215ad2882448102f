-- Cleaned weekly hours and filled employment status of each cohort row.
WITH
-- include: cohort_rows
SELECT referral_record, index_record, employment_id, WeekHoursWorkedCleaned, EmployStatusNoNulls
FROM enriched
