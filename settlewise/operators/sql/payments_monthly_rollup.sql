-- Payments per month, currency and feed.
{payment_models}
SELECT CAST(date_trunc('month', posted_date) AS DATE) AS month_start, currency, source_system, count(*) AS payments,
       count(*) FILTER (WHERE has_amount) AS with_amount, CAST(sum(amount_gbp) AS DECIMAL(28,2)) AS amount_gbp
FROM fct_payments GROUP BY 1, 2, 3
