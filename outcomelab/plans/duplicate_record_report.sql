-- Referrals with more than one row: copies loaded twice and repeated monthly returns.
SELECT ReferralID, count(*) AS rows, count(DISTINCT RecordNumber) AS distinct_records,
       count(*) - count(DISTINCT RecordNumber) AS loaded_twice,
       count(DISTINCT ReportingPeriodEndDate) AS returns,
       min(ReportingPeriodEndDate) AS first_period, max(ReportingPeriodEndDate) AS last_period
FROM referral_data GROUP BY ReferralID HAVING count(*) > 1
