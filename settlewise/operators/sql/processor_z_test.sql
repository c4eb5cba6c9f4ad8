-- Pooled two-proportion z statistic for every processor pair.
{settlement_models}
, per AS (SELECT processor, count(*) AS n, count(*) FILTER (WHERE is_reconciled = false) AS failed
          FROM fct WHERE processor IS NOT NULL GROUP BY processor),
pairs AS (SELECT a.processor AS processor_a, b.processor AS processor_b, a.n AS n_a, b.n AS n_b,
                 a.failed / a.n AS rate_a, b.failed / b.n AS rate_b,
                 (a.failed + b.failed) / (a.n + b.n) AS p
          FROM per a JOIN per b ON a.processor < b.processor)
SELECT processor_a, processor_b, n_a, n_b, CAST(rate_a AS DOUBLE) AS rate_a, CAST(rate_b AS DOUBLE) AS rate_b,
       CASE WHEN p > 0 AND p < 1 THEN (rate_a - rate_b) / sqrt(p * (1 - p) * (1.0 / n_a + 1.0 / n_b)) END AS z,
       CASE WHEN p > 0 AND p < 1 THEN abs((rate_a - rate_b) / sqrt(p * (1 - p) * (1.0 / n_a + 1.0 / n_b))) > 1.96 END
         AS significant
FROM pairs
