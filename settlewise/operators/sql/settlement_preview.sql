-- The ten documents with the smallest settlement_id.
{settlement_models}
SELECT settlement_id, batch_date, processor, raw_account_id AS account_id, gross_gbp AS gross, fees_gbp AS fees,
       is_reconciled AS reconciled
FROM raw
ORDER BY settlement_id ASC NULLS LAST, batch_date ASC NULLS LAST, processor ASC NULLS LAST,
         raw_account_id ASC NULLS LAST, gross_gbp ASC NULLS LAST, fees_gbp ASC NULLS LAST, is_reconciled ASC NULLS LAST
LIMIT 10
