-- One verdict on whether the current and previous patient-index extracts hold the same data.
WITH a AS (
  SELECT l.RecordNumber AS lk, r.RecordNumber AS rk, l.RecordNumber IS NOT NULL AS in_l,
         r.RecordNumber IS NOT NULL AS in_r,
         (CASE WHEN l.LocalPatientID IS DISTINCT FROM r.LocalPatientID THEN 1 ELSE 0 END
          + CASE WHEN l.OrgID_Provider IS DISTINCT FROM r.OrgID_Provider THEN 1 ELSE 0 END
          + CASE WHEN l.IndicesOfDeprivationDecile IS DISTINCT FROM r.IndicesOfDeprivationDecile THEN 1 ELSE 0 END
          + CASE WHEN l.Age_RP_StartDate IS DISTINCT FROM r.Age_RP_StartDate THEN 1 ELSE 0 END
          + CASE WHEN l.Gender IS DISTINCT FROM r.Gender THEN 1 ELSE 0 END
          + CASE WHEN l.EthnicCategory IS DISTINCT FROM r.EthnicCategory THEN 1 ELSE 0 END) AS diffs
  FROM master_patient_index l
  FULL OUTER JOIN patient_index_prior r ON l.RecordNumber IS NOT DISTINCT FROM r.RecordNumber
), dups AS (
  SELECT count(*) AS duplicate_keys FROM (
    SELECT RecordNumber FROM master_patient_index GROUP BY 1 HAVING count(*) > 1
    UNION SELECT RecordNumber FROM patient_index_prior GROUP BY 1 HAVING count(*) > 1)
), s AS (
  SELECT (SELECT count(*) FROM master_patient_index) AS rows_left,
         (SELECT count(*) FROM patient_index_prior) AS rows_right,
         count(*) FILTER (WHERE in_l AND NOT in_r) AS only_left,
         count(*) FILTER (WHERE in_r AND NOT in_l) AS only_right,
         sum(diffs) AS differing_values
  FROM a)
SELECT true AS schema_match, CAST(rows_left AS BIGINT) AS rows_left,
       CAST(rows_right AS BIGINT) AS rows_right, CAST(only_left AS BIGINT) AS only_left,
       CAST(only_right AS BIGINT) AS only_right, CAST(duplicate_keys AS BIGINT) AS duplicate_keys,
       CAST(differing_values AS BIGINT) AS differing_values,
       (rows_left = rows_right AND only_left = 0 AND only_right = 0 AND duplicate_keys = 0
        AND differing_values = 0) AS equal
FROM s, dups
