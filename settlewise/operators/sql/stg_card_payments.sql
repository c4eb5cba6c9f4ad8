-- First copy per raw txn_id, accounts trimmed and matched, currency upper-cased.
{payment_models}
SELECT * FROM stg_card
