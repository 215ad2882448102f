-- Providers with employment status filled for at least 85% of their patient records.
SELECT i.OrgID_Provider, count(*) AS rows, count(e.EmployStatus) AS filled,
       CAST(count(e.EmployStatus) AS DOUBLE) / count(*) AS completeness
FROM master_patient_index i
LEFT JOIN employment_data e ON e.LocalPatientID = i.LocalPatientID
WHERE i.OrgID_Provider IS NOT NULL
GROUP BY i.OrgID_Provider
HAVING CAST(count(e.EmployStatus) AS DOUBLE) / count(*) >= 0.85
