-- Feature rows per decile value with share and equal / proportional quotas.
WITH
-- include: cohort_rows
, c AS (SELECT indices_converted, count(*) AS rows FROM enriched GROUP BY 1),
  n AS (SELECT sum(rows) AS n_valid FROM c WHERE indices_converted BETWEEN 1 AND 10)
SELECT indices_converted, CAST(rows AS BIGINT) AS rows,
       CASE WHEN indices_converted BETWEEN 1 AND 10 THEN CAST(rows AS DOUBLE) / n_valid END AS share,
       CAST(CASE WHEN indices_converted BETWEEN 1 AND 10 THEN least(rows, 50000) ELSE 0 END AS BIGINT)
         AS equal_quota,
       CAST(CASE WHEN indices_converted BETWEEN 1 AND 10
                 THEN least(floor(500000 * rows / n_valid), rows) ELSE 0 END AS BIGINT)
         AS proportional_quota
FROM c, n
