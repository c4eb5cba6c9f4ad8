-- Every day between the first and last payment date.
{payment_models}
, bounds AS (SELECT min(posted_date) AS lo, max(posted_date) AS hi FROM unioned),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date_day FROM bounds WHERE lo IS NOT NULL)
SELECT date_day, CAST(year(date_day) AS INTEGER) AS year, CAST(quarter(date_day) AS INTEGER) AS quarter,
       CAST(month(date_day) AS INTEGER) AS month, strftime(date_day, '%b') AS month_name,
       CAST(dayofweek(date_day) AS INTEGER) AS day_of_week, strftime(date_day, '%a') AS day_name,
       CAST(date_trunc('month', date_day) AS DATE) AS month_start, date_day > DATE '2026-03-31' AS is_outside_q1
FROM days
