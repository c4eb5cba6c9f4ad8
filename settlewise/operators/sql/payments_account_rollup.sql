-- Payments per region, band and currency.
{payment_models}
SELECT region, risk_band, currency, count(*) AS payments, count(DISTINCT account_id) AS accounts,
       count(*) FILTER (WHERE has_amount) AS with_amount, CAST(sum(amount_gbp) AS DECIMAL(28,2)) AS amount_gbp
FROM fct_payments GROUP BY 1, 2, 3
