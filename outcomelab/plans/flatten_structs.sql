-- The data-quality returns with every nested count as a plain column.
SELECT OrgID_Provider, ReportingPeriodEndDate, submitted_at,
       employment.status_valid AS employment_status_valid,
       employment.hours_valid AS employment_hours_valid,
       employment.benefits.jsa_valid AS employment_benefits_jsa_valid,
       employment.benefits.uc_valid AS employment_benefits_uc_valid,
       employment.benefits.benefit_valid AS employment_benefits_benefit_valid,
       employment.benefits.ssp_valid AS employment_benefits_ssp_valid,
       records.referrals AS records_referrals, records.patients AS records_patients
FROM dq_returns
