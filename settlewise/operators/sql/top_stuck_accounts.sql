-- Top twenty (account as sent, band) groups by failed gross.
{settlement_models}
SELECT raw_account_id AS account_id, risk_band, count(*) AS failed_settlements,
       CAST(sum(gross_gbp) AS DECIMAL(22,2)) AS gbp_stuck
FROM raw WHERE is_reconciled = false GROUP BY raw_account_id, risk_band
ORDER BY gbp_stuck DESC NULLS LAST, account_id ASC NULLS LAST, risk_band ASC NULLS LAST LIMIT 20
