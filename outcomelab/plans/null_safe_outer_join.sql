-- Current and previous patient-index extracts aligned on the record number.
SELECT l.RecordNumber AS RecordNumber_left, l.LocalPatientID AS LocalPatientID_left,
       l.OrgID_Provider AS OrgID_Provider_left,
       l.IndicesOfDeprivationDecile AS IndicesOfDeprivationDecile_left,
       l.Age_RP_StartDate AS Age_RP_StartDate_left, l.Gender AS Gender_left,
       l.EthnicCategory AS EthnicCategory_left,
       r.RecordNumber AS RecordNumber_right, r.LocalPatientID AS LocalPatientID_right,
       r.OrgID_Provider AS OrgID_Provider_right,
       r.IndicesOfDeprivationDecile AS IndicesOfDeprivationDecile_right,
       r.Age_RP_StartDate AS Age_RP_StartDate_right, r.Gender AS Gender_right,
       r.EthnicCategory AS EthnicCategory_right
FROM master_patient_index l
FULL OUTER JOIN patient_index_prior r ON l.RecordNumber IS NOT DISTINCT FROM r.RecordNumber
