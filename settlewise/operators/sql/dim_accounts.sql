-- Staged accounts plus the UNKNOWN member.
{payment_models}
SELECT * FROM dim_accounts
