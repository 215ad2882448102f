-- Referrals and recoveries per employment status at referral and at discharge.
WITH
-- include: current_referrals
, records AS (
  SELECT LocalPatientID, RecordedDate, EmploymentID, EmployStatus
  FROM employment_data JOIN employment_record_dates USING (EmploymentID)
  WHERE RecordedDate IS NOT NULL AND LocalPatientID <> 9999999999),
treated AS (
  SELECT * FROM current_referrals
  WHERE CompletedTreatment_Flag AND Caseness_Flag AND year(ServDischDate) = 2021),
statuses AS (
  SELECT t.ReferralID, coalesce(t.Recovery_Flag, false) AS recovery,
    (SELECT max_by(struct_pack(s := EmployStatus), struct_pack(d := RecordedDate, e := EmploymentID))
     FROM records r WHERE r.LocalPatientID = t.LocalPatientID
       AND r.RecordedDate <= t.ReferralRequestReceivedDate).s AS status_at_referral,
    (SELECT max_by(struct_pack(s := EmployStatus), struct_pack(d := RecordedDate, e := EmploymentID))
     FROM records r WHERE r.LocalPatientID = t.LocalPatientID
       AND r.RecordedDate <= t.ServDischDate).s AS status_at_discharge
  FROM treated t)
SELECT status_at_referral, status_at_discharge, count(*) AS referrals,
       count(*) FILTER (recovery) AS recovered
FROM statuses GROUP BY ALL
