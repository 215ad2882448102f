-- Rows left after each cohort stage.
WITH
-- include: cohort_rows
, stages AS (
  SELECT 1 AS stage_order, 'referral_rows' AS stage, (SELECT count(*) FROM referral_data) AS rows
  UNION ALL SELECT 2, 'index_rows', (SELECT count(*) FROM master_patient_index)
  UNION ALL SELECT 3, 'employment_rows', (SELECT count(*) FROM employment_data)
  UNION ALL SELECT 4, 'joined', (SELECT count(*) FROM joined)
  UNION ALL SELECT 5, 'discharged_2021', (SELECT count(*) FROM joined
      WHERE ServDischDate BETWEEN DATE '2021-01-01' AND DATE '2021-12-31')
  UNION ALL SELECT 6, 'completed_caseness', (SELECT count(*) FROM joined
      WHERE ServDischDate BETWEEN DATE '2021-01-01' AND DATE '2021-12-31'
        AND CompletedTreatment_Flag AND Caseness_Flag)
  UNION ALL SELECT 7, 'listed_providers', (SELECT count(*) FROM joined
      WHERE ServDischDate BETWEEN DATE '2021-01-01' AND DATE '2021-12-31'
        AND CompletedTreatment_Flag AND Caseness_Flag
        AND OrgID_Provider IN ('ZP001', 'ZP002', 'ZP003', 'ZP004', 'ZP005', 'ZP006', 'ZP007',
                               'ZP008', 'ZP009', 'ZP010', 'ZP011', 'ZP012', 'ZP013', 'ZP014', 'ZP015'))
  UNION ALL SELECT 8, 'cohort', (SELECT count(*) FROM cohort)
  UNION ALL SELECT 9, 'recovered', (SELECT count(*) FROM enriched WHERE binary_recovery = 1)
)
SELECT CAST(stage_order AS INTEGER) AS stage_order, stage, CAST(rows AS BIGINT) AS rows FROM stages
