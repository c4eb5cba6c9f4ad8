-- One-row headline of reconciliation health.
{settlement_models}
, per AS (SELECT account_id, sum(gross_gbp) AS gbp FROM fct WHERE is_reconciled = false AND gross_gbp IS NOT NULL
          GROUP BY account_id),
top1 AS (SELECT CASE WHEN sum(gbp) = 0 OR max(gbp) IS NULL OR sum(gbp) IS NULL THEN NULL ELSE CAST(CAST((2000 * CAST(max(gbp) * 100 AS HUGEINT) + CAST(sum(gbp) * 100 AS HUGEINT)) // (2 * CAST(sum(gbp) * 100 AS HUGEINT)) AS DECIMAL(10,0)) / 10 AS DECIMAL(4,1)) END AS top_account_share_pct FROM per),
head AS (
  SELECT max(batch_date) AS as_at_date, count(*) AS settlements,
         count(*) FILTER (WHERE is_reconciled = false) AS unreconciled,
         CAST(sum(gross_gbp) FILTER (WHERE is_reconciled = false) AS DECIMAL(22,2)) AS unreconciled_gbp,
         count(DISTINCT account_id) FILTER (WHERE is_reconciled = false)
           + max(CASE WHEN is_reconciled = false AND account_id IS NULL THEN 1 ELSE 0 END) AS accounts_with_stuck,
         count(*) FILTER (WHERE is_contradictory) AS contradictory,
         CAST(sum(gross_gbp) FILTER (WHERE is_contradictory) AS DECIMAL(22,2)) AS contradictory_gbp
  FROM fct)
SELECT as_at_date, settlements, unreconciled, CASE WHEN settlements = 0 OR unreconciled IS NULL OR settlements IS NULL THEN NULL ELSE CAST(CAST((2000 * CAST(unreconciled AS HUGEINT) + CAST(settlements AS HUGEINT)) // (2 * CAST(settlements AS HUGEINT)) AS DECIMAL(10,0)) / 10 AS DECIMAL(4,1)) END AS unreconciled_pct, unreconciled_gbp,
       accounts_with_stuck, top_account_share_pct, contradictory, contradictory_gbp
FROM head, top1
