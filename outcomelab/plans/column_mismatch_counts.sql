-- Per column, aligned records whose values differ between the two extracts.
WITH a AS (
  SELECT l.LocalPatientID AS l1, r.LocalPatientID AS r1, l.OrgID_Provider AS l2, r.OrgID_Provider AS r2,
         l.IndicesOfDeprivationDecile AS l3, r.IndicesOfDeprivationDecile AS r3,
         l.Age_RP_StartDate AS l4, r.Age_RP_StartDate AS r4, l.Gender AS l5, r.Gender AS r5,
         l.EthnicCategory AS l6, r.EthnicCategory AS r6
  FROM master_patient_index l
  FULL OUTER JOIN patient_index_prior r ON l.RecordNumber IS NOT DISTINCT FROM r.RecordNumber
), n AS (SELECT count(*) AS aligned_rows FROM a)
SELECT column_name, CAST(differing AS BIGINT) AS differing, CAST(aligned_rows AS BIGINT) AS aligned_rows
FROM (
  SELECT 'LocalPatientID' AS column_name, count(*) FILTER (WHERE l1 IS DISTINCT FROM r1) AS differing FROM a
  UNION ALL SELECT 'OrgID_Provider', count(*) FILTER (WHERE l2 IS DISTINCT FROM r2) FROM a
  UNION ALL SELECT 'IndicesOfDeprivationDecile', count(*) FILTER (WHERE l3 IS DISTINCT FROM r3) FROM a
  UNION ALL SELECT 'Age_RP_StartDate', count(*) FILTER (WHERE l4 IS DISTINCT FROM r4) FROM a
  UNION ALL SELECT 'Gender', count(*) FILTER (WHERE l5 IS DISTINCT FROM r5) FROM a
  UNION ALL SELECT 'EthnicCategory', count(*) FILTER (WHERE l6 IS DISTINCT FROM r6) FROM a
), n
