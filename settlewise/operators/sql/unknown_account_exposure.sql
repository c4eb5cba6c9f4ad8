-- Payments on accounts missing from the list, per feed and account.
{payment_models}
, pays AS (
  SELECT 'card_acquirer' AS source_system, trim(account_id, ' ') AS account_id,
         CAST(gross_amount AS DECIMAL(18,2)) AS amount_gbp, posted_date AS day FROM kept
  UNION ALL
  SELECT 'bank_feed', trim(customer_account, ' '), CAST(amount_minor_units / 100 AS DECIMAL(18,2)), value_date FROM raw_bank)
SELECT source_system, account_id, count(*) AS payments, CAST(sum(amount_gbp) AS DECIMAL(28,2)) AS amount_gbp,
       min(day) AS first_date, max(day) AS last_date
FROM pays p
WHERE account_id IS NULL OR NOT EXISTS (SELECT 1 FROM stg_accounts a WHERE a.account_id = p.account_id)
GROUP BY 1, 2
