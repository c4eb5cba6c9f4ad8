-- Occurrences and gross per code among failed documents.
{settlement_models}
, codes AS (SELECT unnest(reason_codes) AS reason_code, gross_gbp FROM raw WHERE is_reconciled = false)
SELECT reason_code, count(*) AS n, CAST(sum(gross_gbp) AS DECIMAL(22,2)) AS gbp FROM codes GROUP BY reason_code
