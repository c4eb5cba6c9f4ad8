-- Loaded accounts with the key space-trimmed.
{payment_models}
SELECT * FROM stg_accounts
