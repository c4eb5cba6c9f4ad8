-- Typed settlement fields of every loaded document.
{settlement_models}
SELECT settlement_id, batch_date, processor, account_id, risk_band, gross_gbp, fees_gbp, is_reconciled, reason_codes FROM stg
