-- Joined rows per stored provider code left after each cohort rule, and recovered rows.
WITH
-- include: cohort_rows
, ruled AS (
  SELECT OrgID_Provider, Recovery_Flag,
         ServDischDate BETWEEN DATE '2021-01-01' AND DATE '2021-12-31' AS r1,
         CompletedTreatment_Flag AND Caseness_Flag AS r2,
         OrgID_Provider IN ('ZP001', 'ZP002', 'ZP003', 'ZP004', 'ZP005', 'ZP006', 'ZP007',
                            'ZP008', 'ZP009', 'ZP010', 'ZP011', 'ZP012', 'ZP013', 'ZP014',
                            'ZP015') AS r3,
         IndicesOfDeprivationDecile IS NOT NULL AS r4
  FROM joined
)
SELECT OrgID_Provider, count(*) AS joined,
       count(*) FILTER (WHERE r1) AS discharged_2021,
       count(*) FILTER (WHERE r1 AND r2) AS completed_caseness,
       count(*) FILTER (WHERE r1 AND r2 AND r3) AS listed_providers,
       count(*) FILTER (WHERE r1 AND r2 AND r3 AND r4) AS cohort,
       count(*) FILTER (WHERE r1 AND r2 AND r3 AND r4 AND Recovery_Flag) AS recovered
FROM ruled GROUP BY OrgID_Provider
