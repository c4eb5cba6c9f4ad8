-- Failure rate per processor as sent.
{settlement_models}
SELECT processor, count(*) AS total, count(*) FILTER (WHERE is_reconciled = false) AS failed,
       CASE WHEN count(*) = 0 OR count(*) FILTER (WHERE is_reconciled = false) IS NULL OR count(*) IS NULL THEN NULL ELSE CAST(CAST((2000 * CAST(count(*) FILTER (WHERE is_reconciled = false) AS HUGEINT) + CAST(count(*) AS HUGEINT)) // (2 * CAST(count(*) AS HUGEINT)) AS DECIMAL(10,0)) / 10 AS DECIMAL(4,1)) END AS fail_pct
FROM raw GROUP BY processor
