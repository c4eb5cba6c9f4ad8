-- Count and gross per ageing bucket.
{settlement_models}
SELECT ageing_bucket, count(*) AS n, CAST(sum(gross_gbp) AS DECIMAL(22,2)) AS gbp FROM fct GROUP BY ageing_bucket
