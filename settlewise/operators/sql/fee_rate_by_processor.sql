-- Fees as a share of gross per processor and batch month.
{settlement_models}
, per AS (SELECT processor, CAST(date_trunc('month', batch_date) AS DATE) AS month_start, count(*) AS settlements,
                 CAST(sum(gross_gbp) AS DECIMAL(22,2)) AS gross_gbp, CAST(sum(fees_gbp) AS DECIMAL(22,2)) AS fees_gbp
          FROM stg WHERE gross_gbp IS NOT NULL AND fees_gbp IS NOT NULL GROUP BY 1, 2)
SELECT processor, month_start, settlements, gross_gbp, fees_gbp,
       CASE WHEN gross_gbp = 0 THEN NULL
            ELSE sign(fees_gbp) * sign(gross_gbp) * CAST(CAST((2000 * CAST(abs(fees_gbp) * 100 AS HUGEINT) + CAST(abs(gross_gbp) * 100 AS HUGEINT))
                 // (2 * CAST(abs(gross_gbp) * 100 AS HUGEINT)) AS DECIMAL(10,0)) / 10 AS DECIMAL(4,1)) END AS fee_pct
FROM per
