-- Referral records that break an intake rule, with every rule that they break.
WITH once AS (
  SELECT * FROM referral_data QUALIFY row_number() OVER (PARTITION BY RecordNumber) = 1),
checked AS (
  SELECT RecordNumber, ReferralID, list_filter([
    CASE WHEN LocalPatientID IS NULL OR LocalPatientID = 9999999999
           OR LocalPatientID NOT IN (SELECT LocalPatientID FROM master_patient_index WHERE LocalPatientID IS NOT NULL)
         THEN 'unknown_patient' END,
    CASE WHEN ReferralRequestReceivedDate = DATE '1900-01-01' OR TherapySession_FirstDate = DATE '1900-01-01'
           OR ServDischDate = DATE '1900-01-01' THEN 'default_date' END,
    CASE WHEN TherapySession_FirstDate < ReferralRequestReceivedDate OR ServDischDate < ReferralRequestReceivedDate
           OR ServDischDate < TherapySession_FirstDate THEN 'dates_out_of_order' END,
    CASE WHEN greatest(ReferralRequestReceivedDate, TherapySession_FirstDate, ServDischDate) > ReportingPeriodEndDate
         THEN 'after_return' END], lambda reason: reason IS NOT NULL) AS reasons
  FROM once)
SELECT * FROM checked WHERE len(reasons) > 0
