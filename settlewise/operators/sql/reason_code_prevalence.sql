-- Share of failed and of reconciled settlements carrying each code.
{settlement_models}
, flagged AS (SELECT * FROM fct WHERE is_reconciled IS NOT NULL),
tot AS (SELECT is_reconciled, count(*) AS settlements FROM flagged GROUP BY is_reconciled),
carry AS (SELECT is_reconciled, unnest(list_distinct(list_filter(reason_codes, lambda x: x IS NOT NULL))) AS reason_code FROM flagged),
per AS (SELECT is_reconciled, reason_code, count(*) AS carrying FROM carry GROUP BY is_reconciled, reason_code)
SELECT p.is_reconciled, p.reason_code, p.carrying, t.settlements, CASE WHEN t.settlements = 0 OR p.carrying IS NULL OR t.settlements IS NULL THEN NULL ELSE CAST(CAST((2000 * CAST(p.carrying AS HUGEINT) + CAST(t.settlements AS HUGEINT)) // (2 * CAST(t.settlements AS HUGEINT)) AS DECIMAL(10,0)) / 10 AS DECIMAL(4,1)) END AS pct
FROM per p JOIN tot t ON p.is_reconciled = t.is_reconciled
