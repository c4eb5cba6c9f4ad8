-- Count and gross of documents flagged not reconciled.
{settlement_models}
SELECT count(*) AS n, CAST(sum(gross_gbp) AS DECIMAL(22,2)) AS gbp_unreconciled FROM raw WHERE is_reconciled = false
