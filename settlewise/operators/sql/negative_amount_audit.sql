-- Loaded card lines with a negative amount not marked reversed.
{payment_models}
SELECT txn_id, posted_date, account_id, gross_amount, status, file_path, line_no FROM raw_card
WHERE gross_amount < 0 AND status <> 'reversed'
