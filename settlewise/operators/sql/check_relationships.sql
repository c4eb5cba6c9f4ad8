-- Union account ids with no row in the account dimension.
{payment_models}
SELECT account_id, source_system, count(*) AS n FROM unioned u
WHERE account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_accounts d WHERE d.account_id = u.account_id)
GROUP BY 1, 2
