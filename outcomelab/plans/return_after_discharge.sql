-- Product-limit estimate of staying away after completed treatment.
WITH
-- include: current_referrals
, known AS (SELECT * FROM current_referrals WHERE LocalPatientID <> 9999999999),
last_return AS (SELECT max(ReportingPeriodEndDate) AS day FROM referral_data),
spells AS (
  SELECT d.ReferralID, CASE WHEN d.Recovery_Flag THEN 1 ELSE 0 END AS binary_recovery,
         date_diff('day', d.ServDischDate, coalesce(min(n.ReferralRequestReceivedDate), any_value(e.day))) AS day,
         min(n.ReferralRequestReceivedDate) IS NOT NULL AS returned
  FROM known d CROSS JOIN last_return e
  LEFT JOIN known n ON n.LocalPatientID = d.LocalPatientID AND n.ReferralID <> d.ReferralID
   AND n.ReferralRequestReceivedDate > d.ServDischDate AND n.ReferralRequestReceivedDate <= e.day
  WHERE d.CompletedTreatment_Flag AND d.Caseness_Flag AND d.ServDischDate <= e.day
  GROUP BY d.ReferralID, d.Recovery_Flag, d.ServDischDate),
days AS (
  SELECT binary_recovery, day, count(*) FILTER (returned) AS returned,
         sum(count(*)) OVER (PARTITION BY binary_recovery ORDER BY day DESC) AS at_risk
  FROM spells GROUP BY binary_recovery, day)
SELECT binary_recovery, CAST(day AS INTEGER) AS day, CAST(at_risk AS BIGINT) AS at_risk, returned,
       (SELECT product(1 - CAST(b.returned AS DOUBLE) / b.at_risk) FROM days b
        WHERE b.binary_recovery = a.binary_recovery AND b.day <= a.day) AS still_away
FROM days a WHERE returned > 0
