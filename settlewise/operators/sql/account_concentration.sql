-- Accounts with stuck money and the top 1, 5 and 20 shares.
{settlement_models}
, per AS (SELECT account_id, sum(gross_gbp) AS gbp FROM fct WHERE is_reconciled = false AND gross_gbp IS NOT NULL
          GROUP BY account_id),
ranked AS (SELECT gbp, row_number() OVER (ORDER BY gbp DESC) AS r FROM per),
ks AS (SELECT unnest([1, 5, 20]) AS k),
tot AS (SELECT count(*) AS accounts_with_stuck, CAST(sum(gbp) AS DECIMAL(22,2)) AS total_gbp FROM per),
topk AS (SELECT k, CAST(sum(gbp) AS DECIMAL(22,2)) AS top_k_gbp FROM ks LEFT JOIN ranked ON r <= k GROUP BY k)
SELECT CAST(k AS INTEGER) AS k, accounts_with_stuck, top_k_gbp, total_gbp, CASE WHEN total_gbp = 0 OR top_k_gbp IS NULL OR total_gbp IS NULL THEN NULL ELSE CAST(CAST((2000 * CAST(top_k_gbp * 100 AS HUGEINT) + CAST(total_gbp * 100 AS HUGEINT)) // (2 * CAST(total_gbp * 100 AS HUGEINT)) AS DECIMAL(10,0)) / 10 AS DECIMAL(4,1)) END AS share_pct
FROM topk, tot
