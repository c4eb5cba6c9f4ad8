-- Settlements aged against the latest batch date, bucketed and flagged.
{settlement_models}
SELECT settlement_id, batch_date, processor, account_id, risk_band, gross_gbp, fees_gbp, is_reconciled, reason_codes,
       CAST(days_outstanding AS INTEGER) AS days_outstanding, ageing_bucket, is_contradictory FROM fct
