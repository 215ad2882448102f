-- Every raw value of every coded column with its row count and recognition flag.
WITH v AS (
  SELECT 'referral_data' AS table_name, 'PrimaryPresentingComplaint' AS column_name,
         PrimaryPresentingComplaint AS value,
         coalesce(PrimaryPresentingComplaint IN ('Depression',
           'Anxiety and stress related disorders (Total)', 'Unspecified',
           'Invalid Data supplied', 'Other'), false) AS recognised
  FROM referral_data
  UNION ALL SELECT 'master_patient_index', 'OrgID_Provider', OrgID_Provider,
         coalesce(regexp_full_match(OrgID_Provider, 'ZP0[0-9][0-9]')
                  AND CAST(substr(OrgID_Provider, 3) AS INTEGER) BETWEEN 1 AND 48, false)
  FROM master_patient_index
  UNION ALL SELECT 'master_patient_index', 'IndicesOfDeprivationDecile', IndicesOfDeprivationDecile,
         coalesce(IndicesOfDeprivationDecile IN ('1', '2', '3', '4', '5', '6', '7', '8', '9', '10'), false)
  FROM master_patient_index
  UNION ALL SELECT 'master_patient_index', 'Gender', Gender, coalesce(Gender IN ('1', '2'), false)
  FROM master_patient_index
  UNION ALL SELECT 'master_patient_index', 'EthnicCategory', EthnicCategory,
         coalesce(EthnicCategory IN ('A', 'B', 'C', 'D', 'E', 'F', 'G', 'H', 'J', 'K', 'L', 'M',
                                     'N', 'P', 'R', 'S'), false)
  FROM master_patient_index
  UNION ALL SELECT 'employment_data', 'EmployStatus', EmployStatus,
         coalesce(EmployStatus IN ('01', '02', '04', '08', 'ZZ'), false) FROM employment_data
  UNION ALL SELECT 'employment_data', 'WeekHoursWorked', WeekHoursWorked,
         coalesce(WeekHoursWorked IN ('01', '02', '03', '04', '98'), false) FROM employment_data
  UNION ALL SELECT 'employment_data', 'JSAInd', JSAInd, coalesce(JSAInd IN ('Y', 'N'), false) FROM employment_data
  UNION ALL SELECT 'employment_data', 'UCInd', UCInd, coalesce(UCInd IN ('Y', 'N'), false) FROM employment_data
  UNION ALL SELECT 'employment_data', 'BenefitRecInd', BenefitRecInd,
         coalesce(BenefitRecInd IN ('Y', 'N'), false) FROM employment_data
  UNION ALL SELECT 'employment_data', 'SSPInd', SSPInd, coalesce(SSPInd IN ('Y', 'N'), false) FROM employment_data
  UNION ALL SELECT 'employment_data', 'SelfEmployInd', SelfEmployInd,
         coalesce(SelfEmployInd IN ('Y', 'N'), false) FROM employment_data
)
SELECT table_name, column_name, value, count(*) AS rows, recognised
FROM v GROUP BY table_name, column_name, value, recognised
