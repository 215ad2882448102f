-- Open referrals per provider at each month end, waiting or in treatment.
WITH
-- include: current_referrals
, months AS (SELECT DISTINCT ReportingPeriodEndDate AS month_end FROM referral_data),
open_referrals AS (
  SELECT i.OrgID_Provider, month_end, r.ReferralRequestReceivedDate AS request,
         coalesce(r.TherapySession_FirstDate <= month_end, false) AS treated
  FROM current_referrals r LEFT JOIN latest_index i USING (LocalPatientID)
  JOIN months ON r.ReferralRequestReceivedDate <= month_end
   AND (r.ServDischDate IS NULL OR r.ServDischDate > month_end))
SELECT OrgID_Provider, month_end, count(*) FILTER (NOT treated) AS waiting,
       count(*) FILTER (treated) AS in_treatment,
       count(*) FILTER (NOT treated AND date_diff('day', request, month_end) > 42) AS over_six_weeks
FROM open_referrals GROUP BY OrgID_Provider, month_end
