-- Payments per weekday and feed.
{payment_models}
SELECT CAST(dayofweek(posted_date) AS INTEGER) AS day_of_week, strftime(posted_date, '%a') AS day_name, source_system,
       count(*) AS payments, count(*) FILTER (WHERE has_amount) AS with_amount,
       CAST(sum(amount_gbp) AS DECIMAL(28,2)) AS amount_gbp
FROM fct_payments WHERE posted_date IS NOT NULL GROUP BY 1, 2, 3
