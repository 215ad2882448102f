-- Rounded outcome counts per combination of provider and patient group.
WITH
-- include: current_referrals
, people AS (
  SELECT coalesce(OrgID_Provider, 'Not_known') AS provider,
    coalesce(CASE WHEN regexp_full_match(trim(IndicesOfDeprivationDecile), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
         THEN CAST(TRY_CAST(trunc(TRY_CAST(trim(IndicesOfDeprivationDecile) AS DOUBLE)) AS INTEGER) AS VARCHAR)
         END, 'Not_known') AS deprivation,
    CASE TRY_CAST(Gender AS INTEGER) WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' ELSE 'Not_known' END AS gender,
    CASE WHEN Age_RP_StartDate < 18 THEN '<18' WHEN Age_RP_StartDate <= 30 THEN '18-30'
         WHEN Age_RP_StartDate <= 50 THEN '30-50' WHEN Age_RP_StartDate <= 70 THEN '50-70'
         WHEN Age_RP_StartDate > 70 THEN '+70' ELSE 'Not_known' END AS age,
    CASE WHEN EthnicCategory IN ('A', 'B', 'C') THEN 'White' WHEN EthnicCategory IN ('D', 'E', 'F', 'G') THEN 'Mixed'
         WHEN EthnicCategory IN ('H', 'J', 'K', 'L') THEN 'Asian' WHEN EthnicCategory IN ('M', 'N', 'P') THEN 'Black'
         WHEN EthnicCategory IN ('R', 'S') THEN 'Other' ELSE 'Not_known' END AS ethnicity,
    coalesce(date_diff('day', ReferralRequestReceivedDate, TherapySession_FirstDate) <= 42, false) AS soon,
    Recovery_Flag
  FROM current_referrals r LEFT JOIN latest_index i ON i.LocalPatientID = r.LocalPatientID
  WHERE CompletedTreatment_Flag AND Caseness_Flag AND year(ServDischDate) = 2021),
counts AS (
  SELECT coalesce(provider, 'All') AS provider, coalesce(deprivation, 'All') AS deprivation,
         coalesce(gender, 'All') AS gender, coalesce(age, 'All') AS age, coalesce(ethnicity, 'All') AS ethnicity,
         count(*) AS n, count(*) FILTER (soon) AS s, count(*) FILTER (Recovery_Flag) AS r
  FROM people GROUP BY CUBE (provider, deprivation, gender, age, ethnicity) HAVING count(*) > 0),
shown AS (
  SELECT provider, deprivation, gender, age, ethnicity,
         CASE WHEN n NOT BETWEEN 1 AND 4 THEN (n + 2) // 5 * 5 END AS referrals,
         CASE WHEN s NOT BETWEEN 1 AND 4 THEN (s + 2) // 5 * 5 END AS within_six_weeks,
         CASE WHEN r NOT BETWEEN 1 AND 4 THEN (r + 2) // 5 * 5 END AS recovered
  FROM counts)
SELECT *, recovered / nullif(referrals, 0) AS recovery_rate FROM shown
