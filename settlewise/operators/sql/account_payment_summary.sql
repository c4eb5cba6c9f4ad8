-- Per account, card and bank payments, value and date range.
{payment_models}
, listed AS (SELECT account_id, min(account_name) AS account_name, min(region) AS region FROM dim_accounts GROUP BY account_id),
pays AS (SELECT account_id, count(*) FILTER (WHERE source_system = 'card_acquirer') AS card_payments,
                count(*) FILTER (WHERE source_system = 'bank_feed') AS bank_payments,
                CAST(sum(amount_gbp) AS DECIMAL(28,2)) AS amount_gbp, min(posted_date) AS first_date,
                max(posted_date) AS last_date
         FROM fct_payments WHERE account_id IS NOT NULL GROUP BY account_id)
SELECT coalesce(l.account_id, p.account_id) AS account_id, l.account_name, l.region,
       coalesce(p.card_payments, 0) AS card_payments, coalesce(p.bank_payments, 0) AS bank_payments,
       p.amount_gbp, p.first_date, p.last_date
FROM listed l FULL OUTER JOIN pays p ON l.account_id = p.account_id
