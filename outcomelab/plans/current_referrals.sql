-- Each referral's current version: the latest return, the larger record number among several.
current_referrals AS (
  SELECT * FROM referral_data
  QUALIFY row_number() OVER (PARTITION BY ReferralID
                             ORDER BY ReportingPeriodEndDate DESC, RecordNumber DESC) = 1
),
latest_index AS (
  SELECT * FROM master_patient_index
  QUALIFY row_number() OVER (PARTITION BY LocalPatientID ORDER BY RecordNumber DESC) = 1
)
