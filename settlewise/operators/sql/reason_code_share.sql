-- Each code's share of code occurrences within its reconciled value.
{settlement_models}
, codes AS (SELECT is_reconciled AS reconciled, unnest(reason_codes) AS reason_code FROM raw),
per AS (SELECT reconciled, reason_code, count(*) AS n FROM codes GROUP BY reconciled, reason_code),
tot AS (SELECT reconciled, sum(n) AS total FROM per GROUP BY reconciled)
SELECT p.reconciled, p.reason_code, p.n, CASE WHEN t.total = 0 OR p.n IS NULL OR t.total IS NULL THEN NULL ELSE CAST(CAST((2000 * CAST(p.n AS HUGEINT) + CAST(t.total AS HUGEINT)) // (2 * CAST(t.total AS HUGEINT)) AS DECIMAL(10,0)) / 10 AS DECIMAL(4,1)) END AS pct_of_group
FROM per p JOIN tot t ON p.reconciled IS NOT DISTINCT FROM t.reconciled
