-- Ageing buckets as they stood on 2026-03-31.
{settlement_models}
, aged AS (SELECT gross_gbp, datediff('day', batch_date, DATE '2026-03-31') AS age,
             CASE WHEN is_reconciled THEN 'Reconciled'
                  WHEN datediff('day', batch_date, DATE '2026-03-31') <= 7 THEN '0-7 days'
                  WHEN datediff('day', batch_date, DATE '2026-03-31') <= 30 THEN '8-30 days'
                  ELSE '31+ days' END AS ageing_bucket
           FROM stg WHERE batch_date <= DATE '2026-03-31')
SELECT ageing_bucket, count(*) AS n, CAST(sum(gross_gbp) AS DECIMAL(22,2)) AS gbp, CAST(max(age) AS INTEGER) AS oldest_days
FROM aged GROUP BY ageing_bucket
