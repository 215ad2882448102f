-- Rows and recovery rate for every group of each segment dimension.
WITH
-- include: cohort_rows
, pairs AS (
  SELECT 'gender' AS dimension, gender_groups AS grp, binary_recovery FROM enriched
  UNION ALL SELECT 'age', age_groups, binary_recovery FROM enriched
  UNION ALL SELECT 'ethnicity', Ethnicity, binary_recovery FROM enriched
  UNION ALL SELECT 'symptom', PrimaryPresentingComplaint, binary_recovery FROM enriched
)
SELECT dimension, grp, count(*) AS rows, CAST(sum(binary_recovery) AS BIGINT) AS recovered,
       CAST(sum(binary_recovery) AS DOUBLE) / count(*) AS recovery_rate
FROM pairs GROUP BY dimension, grp
