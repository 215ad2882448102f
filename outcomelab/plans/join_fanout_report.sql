-- Patients whose index or employment records multiply their referral rows.
WITH ref AS (SELECT LocalPatientID, count(*) AS referral_rows FROM referral_data
             WHERE LocalPatientID IS NOT NULL GROUP BY 1),
     idx AS (SELECT LocalPatientID, count(*) AS index_rows FROM master_patient_index GROUP BY 1),
     emp AS (SELECT LocalPatientID, count(*) AS employment_rows FROM employment_data GROUP BY 1),
     c AS (
  SELECT ref.LocalPatientID, referral_rows, coalesce(index_rows, 0) AS index_rows,
         coalesce(employment_rows, 0) AS employment_rows
  FROM ref LEFT JOIN idx USING (LocalPatientID) LEFT JOIN emp USING (LocalPatientID))
SELECT LocalPatientID, CAST(referral_rows AS BIGINT) AS referral_rows,
       CAST(index_rows AS BIGINT) AS index_rows, CAST(employment_rows AS BIGINT) AS employment_rows,
       CAST(CASE WHEN index_rows > 0
                 THEN referral_rows * index_rows * greatest(1, employment_rows)
                 ELSE referral_rows END AS BIGINT) AS joined_rows
FROM c
WHERE (CASE WHEN index_rows > 0 THEN referral_rows * index_rows * greatest(1, employment_rows)
            ELSE referral_rows END) > referral_rows
