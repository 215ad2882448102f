-- Cohort rows with every derived column of the study, in plain SQL (DuckDB dialect).
-- Included by the reference SQL of the cohort jobs.
patients AS (
  SELECT i.LocalPatientID AS _patient, i.RecordNumber AS index_record,
         i.OrgID_Provider, i.IndicesOfDeprivationDecile, i.Age_RP_StartDate, i.Gender,
         i.EthnicCategory, e.EmploymentID AS employment_id, e.EmployStatus,
         e.WeekHoursWorked, e.JSAInd, e.UCInd, e.BenefitRecInd, e.SSPInd, e.SelfEmployInd
  FROM master_patient_index i
  LEFT JOIN employment_data e ON e.LocalPatientID = i.LocalPatientID
),
joined AS (
  SELECT r.RecordNumber AS referral_record, r.ReferralID, r.LocalPatientID,
         r.ReportingPeriodEndDate, r.ServDischDate, r.ReferralRequestReceivedDate,
         r.TherapySession_FirstDate, r.CompletedTreatment_Flag, r.Caseness_Flag,
         r.Recovery_Flag, r.PrimaryPresentingComplaint, r.CareContact_Count,
         p.index_record, p.OrgID_Provider, p.IndicesOfDeprivationDecile, p.Age_RP_StartDate,
         p.Gender, p.EthnicCategory, p.employment_id, p.EmployStatus, p.WeekHoursWorked,
         p.JSAInd, p.UCInd, p.BenefitRecInd, p.SSPInd, p.SelfEmployInd
  FROM referral_data r
  LEFT JOIN patients p ON r.LocalPatientID = p._patient
),
cohort AS (
  SELECT * FROM joined
  WHERE ServDischDate BETWEEN DATE '2021-01-01' AND DATE '2021-12-31'
    AND CompletedTreatment_Flag AND Caseness_Flag
    AND OrgID_Provider IN ('ZP001', 'ZP002', 'ZP003', 'ZP004', 'ZP005', 'ZP006', 'ZP007',
                           'ZP008', 'ZP009', 'ZP010', 'ZP011', 'ZP012', 'ZP013', 'ZP014', 'ZP015')
    AND IndicesOfDeprivationDecile IS NOT NULL
),
waits AS (
  SELECT *,
    ReferralRequestReceivedDate IS NULL AS referral_null,
    TherapySession_FirstDate IS NULL AS treatment_null,
    CAST(date_diff('day', ReferralRequestReceivedDate, TherapySession_FirstDate) AS INTEGER) AS days_passed
  FROM cohort
),
codes AS (
  SELECT *,
    CASE WHEN days_passed <= 42 THEN 1 ELSE 0 END AS six_week_wait,
    CASE WHEN EthnicCategory IN ('A', 'B', 'C') THEN 'White'
         WHEN EthnicCategory IN ('D', 'E', 'F', 'G') THEN 'Mixed'
         WHEN EthnicCategory IN ('H', 'J', 'K', 'L') THEN 'Asian'
         WHEN EthnicCategory IN ('M', 'N', 'P') THEN 'Black'
         WHEN EthnicCategory IN ('R', 'S') THEN 'Other'
         ELSE 'Not_known' END AS Ethnicity,
    CASE TRY_CAST(Gender AS INTEGER) WHEN 1 THEN 'Male' WHEN 2 THEN 'Female'
         ELSE 'Not_known' END AS gender_groups,
    CASE WHEN Age_RP_StartDate < 18 THEN '<18'
         WHEN Age_RP_StartDate <= 30 THEN '18-30'
         WHEN Age_RP_StartDate <= 50 THEN '30-50'
         WHEN Age_RP_StartDate <= 70 THEN '50-70'
         WHEN Age_RP_StartDate > 70 THEN '+70'
         ELSE 'Not_known' END AS age_groups,
    CASE WHEN EmployStatus = '01' THEN '01'
         WHEN EmployStatus IN ('02', '08') THEN '98'
         WHEN WeekHoursWorked IN ('02', '03', '04') THEN 'part_time'
         WHEN WeekHoursWorked IS NULL THEN '99'
         ELSE WeekHoursWorked END AS WeekHoursWorkedCleaned,
    replace(coalesce(EmployStatus, '01'), 'ZZ', '01') AS EmployStatusNoNulls,
    CASE WHEN regexp_full_match(trim(IndicesOfDeprivationDecile), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
         THEN TRY_CAST(trunc(TRY_CAST(trim(IndicesOfDeprivationDecile) AS DOUBLE)) AS INTEGER)
         END AS indices_converted
  FROM waits
),
enriched AS (
  SELECT *,
    CASE WHEN Recovery_Flag THEN 1 ELSE 0 END AS binary_recovery,
    CASE WHEN EmployStatusNoNulls = '01' OR WeekHoursWorkedCleaned = '01' THEN 1 ELSE 0 END
      AS binary_full_time_employment_status,
    CASE WHEN EmployStatusNoNulls = '02' OR WeekHoursWorkedCleaned = '98' THEN 1 ELSE 0 END
      AS binary_unemployment_status,
    CASE WHEN BenefitRecInd = 'Y' OR UCInd = 'Y' THEN 1 ELSE 0 END AS binary_benefits_status,
    CASE WHEN JSAInd = 'Y' THEN 1 ELSE 0 END AS binary_job_seeker_allowance_status,
    CASE WHEN SelfEmployInd = 'Y' THEN 1 ELSE 0 END AS binary_selfemployment_status,
    CASE WHEN SSPInd = 'Y' OR EmployStatusNoNulls = '04' THEN 1 ELSE 0 END AS binary_sickpay_status,
    CASE WHEN WeekHoursWorkedCleaned = 'part_time' THEN 1 ELSE 0 END AS binary_partime_status,
    CASE WHEN CareContact_Count >= 6 THEN 1 ELSE 0 END AS six_or_more_treatment_sessions
  FROM codes
)
