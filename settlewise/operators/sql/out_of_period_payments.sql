-- Payments after 2026-03-31 per feed and month.
{payment_models}
SELECT source_system, CAST(date_trunc('month', posted_date) AS DATE) AS month_start, count(*) AS payments,
       CAST(sum(amount_gbp) AS DECIMAL(28,2)) AS amount_gbp, min(posted_date) AS first_date, max(posted_date) AS last_date
FROM fct_payments WHERE posted_date > DATE '2026-03-31' GROUP BY 1, 2
