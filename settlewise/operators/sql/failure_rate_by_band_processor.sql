-- Failure rates by band and processor with subtotals.
{settlement_models}
, cube_rows AS (
  SELECT risk_band, processor, grouping(risk_band) = 0 AS by_band, grouping(processor) = 0 AS by_processor,
         count(*) AS total, count(*) FILTER (WHERE is_reconciled = false) AS failed
  FROM fct GROUP BY CUBE (risk_band, processor))
SELECT risk_band, processor, by_band, by_processor, total, failed, CASE WHEN total = 0 OR failed IS NULL OR total IS NULL THEN NULL ELSE CAST(CAST((2000 * CAST(failed AS HUGEINT) + CAST(total AS HUGEINT)) // (2 * CAST(total AS HUGEINT)) AS DECIMAL(10,0)) / 10 AS DECIMAL(4,1)) END AS fail_pct FROM cube_rows
