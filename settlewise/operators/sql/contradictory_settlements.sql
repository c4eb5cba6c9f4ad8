-- Failed documents carrying the exact code OK.
{settlement_models}
SELECT count(*) AS tagged_ok_but_failed, CAST(sum(gross_gbp) AS DECIMAL(22,2)) AS gbp
FROM raw WHERE is_reconciled = false AND coalesce(list_contains(list_filter(reason_codes, lambda x: x IS NOT NULL), 'OK'), false)
