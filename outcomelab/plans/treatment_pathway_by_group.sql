-- Referrals from request to recovery per group of four dimensions.
WITH
-- include: current_referrals
, people AS (
  SELECT r.*, coalesce(date_diff('day', ReferralRequestReceivedDate, TherapySession_FirstDate) <= 42, false) AS soon,
    CASE TRY_CAST(Gender AS INTEGER) WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' ELSE 'Not_known' END AS gender,
    CASE WHEN Age_RP_StartDate < 18 THEN '<18' WHEN Age_RP_StartDate <= 30 THEN '18-30'
         WHEN Age_RP_StartDate <= 50 THEN '30-50' WHEN Age_RP_StartDate <= 70 THEN '50-70'
         WHEN Age_RP_StartDate > 70 THEN '+70' ELSE 'Not_known' END AS age,
    CASE WHEN EthnicCategory IN ('A', 'B', 'C') THEN 'White' WHEN EthnicCategory IN ('D', 'E', 'F', 'G') THEN 'Mixed'
         WHEN EthnicCategory IN ('H', 'J', 'K', 'L') THEN 'Asian' WHEN EthnicCategory IN ('M', 'N', 'P') THEN 'Black'
         WHEN EthnicCategory IN ('R', 'S') THEN 'Other' ELSE 'Not_known' END AS ethnicity,
    CASE WHEN regexp_full_match(trim(IndicesOfDeprivationDecile), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
         THEN CAST(TRY_CAST(trunc(TRY_CAST(trim(IndicesOfDeprivationDecile) AS DOUBLE)) AS INTEGER) AS VARCHAR)
         END AS decile
  FROM current_referrals r LEFT JOIN latest_index i ON i.LocalPatientID = r.LocalPatientID),
dimensions AS (
  SELECT 'gender' AS dimension, gender AS grp, * FROM people
  UNION ALL SELECT 'age', age, * FROM people
  UNION ALL SELECT 'ethnicity', ethnicity, * FROM people
  UNION ALL SELECT 'deprivation', coalesce(decile, 'Not_known'), * FROM people)
SELECT dimension, grp, count(*) AS referrals,
       count(*) FILTER (TherapySession_FirstDate IS NOT NULL) AS started,
       count(*) FILTER (soon) AS within_six_weeks,
       count(*) FILTER (CompletedTreatment_Flag) AS completed,
       count(*) FILTER (CompletedTreatment_Flag AND Caseness_Flag) AS at_caseness,
       count(*) FILTER (CompletedTreatment_Flag AND Caseness_Flag AND Recovery_Flag) AS recovered
FROM dimensions GROUP BY dimension, grp
