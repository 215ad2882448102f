-- Rows, sampleable rows, recoveries and equal-quota sample size for all 756 segments.
WITH
-- include: cohort_rows
, cells AS (
  SELECT CASE WHEN PrimaryPresentingComplaint IN ('Depression', 'Unspecified',
                   'Invalid Data supplied', 'Other') THEN PrimaryPresentingComplaint
              WHEN PrimaryPresentingComplaint = 'Anxiety and stress related disorders (Total)'
                   THEN 'Anxiety and stress disorders' END AS symptom,
         CASE WHEN gender_groups IN ('Male', 'Female') THEN gender_groups END AS gender,
         CASE WHEN age_groups IN ('<18', '18-30', '30-50', '50-70', '+70') THEN age_groups END AS age,
         Ethnicity AS ethnicity, indices_converted AS decile, binary_recovery
  FROM enriched),
  sym(v) AS (VALUES ('All'), ('Depression'), ('Anxiety and stress disorders'), ('Unspecified'),
                    ('Invalid Data supplied'), ('Other')),
  gen(v) AS (VALUES ('All'), ('Male'), ('Female')),
  ag(v) AS (VALUES ('All'), ('<18'), ('18-30'), ('30-50'), ('50-70'), ('+70')),
  eth(v) AS (VALUES ('All'), ('White'), ('Mixed'), ('Asian'), ('Black'), ('Other'), ('Not_known')),
  grid AS (SELECT sym.v AS symptom, gen.v AS gender, ag.v AS age, eth.v AS ethnicity
           FROM sym, gen, ag, eth),
  per_decile AS (
  SELECT g.symptom, g.gender, g.age, g.ethnicity, c.decile, count(*) AS n,
         sum(c.binary_recovery) AS rec
  FROM grid g JOIN cells c
    ON (g.symptom = 'All' OR g.symptom = c.symptom) AND (g.gender = 'All' OR g.gender = c.gender)
   AND (g.age = 'All' OR g.age = c.age) AND (g.ethnicity = 'All' OR g.ethnicity = c.ethnicity)
  GROUP BY ALL),
  sizes AS (
  SELECT symptom, gender, age, ethnicity, sum(n) AS rows,
         sum(CASE WHEN decile BETWEEN 1 AND 10 THEN n ELSE 0 END) AS sampleable,
         sum(rec) AS recovered,
         sum(CASE WHEN decile BETWEEN 1 AND 10 THEN least(n, 50000) ELSE 0 END) AS sample_rows
  FROM per_decile GROUP BY ALL)
SELECT g.symptom, g.gender, g.age, g.ethnicity,
       CAST(coalesce(rows, 0) AS BIGINT) AS rows, CAST(coalesce(sampleable, 0) AS BIGINT) AS sampleable,
       CAST(coalesce(recovered, 0) AS BIGINT) AS recovered,
       CAST(coalesce(sample_rows, 0) AS BIGINT) AS sample_rows
FROM grid g LEFT JOIN sizes s USING (symptom, gender, age, ethnicity)
