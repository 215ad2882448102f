-- Patient-index records added, removed or changed since the previous extract.
WITH a AS (
  SELECT coalesce(l.RecordNumber, r.RecordNumber) AS RecordNumber,
         CASE WHEN l.RecordNumber IS NOT NULL THEN l.LocalPatientID ELSE r.LocalPatientID END AS LocalPatientID,
         l.RecordNumber IS NOT NULL AS in_l, r.RecordNumber IS NOT NULL AS in_r,
         list_filter([
           CASE WHEN l.LocalPatientID IS DISTINCT FROM r.LocalPatientID THEN 'LocalPatientID' END,
           CASE WHEN l.OrgID_Provider IS DISTINCT FROM r.OrgID_Provider THEN 'OrgID_Provider' END,
           CASE WHEN l.IndicesOfDeprivationDecile IS DISTINCT FROM r.IndicesOfDeprivationDecile
                THEN 'IndicesOfDeprivationDecile' END,
           CASE WHEN l.Age_RP_StartDate IS DISTINCT FROM r.Age_RP_StartDate THEN 'Age_RP_StartDate' END,
           CASE WHEN l.Gender IS DISTINCT FROM r.Gender THEN 'Gender' END,
           CASE WHEN l.EthnicCategory IS DISTINCT FROM r.EthnicCategory THEN 'EthnicCategory' END],
           lambda x: x IS NOT NULL) AS changed
  FROM master_patient_index l
  FULL OUTER JOIN patient_index_prior r ON l.RecordNumber IS NOT DISTINCT FROM r.RecordNumber)
SELECT RecordNumber, LocalPatientID,
       CASE WHEN in_l AND NOT in_r THEN 'added' WHEN in_r AND NOT in_l THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN in_l AND in_r THEN changed ELSE CAST([] AS VARCHAR[]) END AS changed_columns
FROM a WHERE NOT (in_l AND in_r) OR len(changed) > 0
