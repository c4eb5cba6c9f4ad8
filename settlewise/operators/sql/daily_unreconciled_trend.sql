-- Per batch day totals with a running failed gross.
{settlement_models}
, per AS (SELECT batch_date, count(*) AS settlements, count(*) FILTER (WHERE is_reconciled = false) AS unreconciled,
                 CAST(coalesce(sum(gross_gbp) FILTER (WHERE is_reconciled = false), 0) AS DECIMAL(22,2)) AS unreconciled_gbp
          FROM fct WHERE batch_date IS NOT NULL GROUP BY batch_date)
SELECT batch_date, settlements, unreconciled, unreconciled_gbp,
       CAST(sum(unreconciled_gbp) OVER (ORDER BY batch_date) AS DECIMAL(22,2)) AS cumulative_gbp FROM per
