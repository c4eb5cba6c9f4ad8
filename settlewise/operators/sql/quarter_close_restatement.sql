-- The kept copy of each card payment is chosen once for every quarter end, among the lines landed by then.
{payment_models}
, landed_card AS (
  SELECT r.*, landed_ts FROM raw_card r JOIN landed_files USING (file_path)
), quarters AS (
  SELECT DISTINCT date_trunc('quarter', posted_date)::DATE AS q FROM raw_card WHERE posted_date IS NOT NULL
), as_closed AS (
  SELECT q, txn_id, posted_date, gross_amount, currency,
         row_number() OVER (PARTITION BY q, txn_id ORDER BY
           posted_date ASC NULLS LAST, gross_amount ASC NULLS LAST, account_id ASC NULLS LAST,
           merchant_name ASC NULLS LAST, currency ASC NULLS LAST, channel ASC NULLS LAST, status ASC NULLS LAST) AS rn
  FROM quarters JOIN landed_card ON landed_ts < q + INTERVAL 3 MONTH
), measured AS (
  SELECT q, 'card_acquirer' AS source_system, upper(currency) AS currency, gross_amount AS gbp, 1 AS closed, 0 AS final
  FROM as_closed WHERE rn = 1 AND date_trunc('quarter', posted_date) = q
  UNION ALL
  SELECT date_trunc('quarter', posted_date), 'card_acquirer', upper(currency), gross_amount, 0, 1
  FROM kept WHERE posted_date IS NOT NULL
  UNION ALL
  SELECT date_trunc('quarter', value_date), 'bank_feed', upper(currency_code), CAST(amount_minor_units / 100 AS DECIMAL(18,2)),
         CAST(landed_ts < date_trunc('quarter', value_date) + INTERVAL 3 MONTH AS INTEGER), 1
  FROM raw_bank JOIN landed_files USING (file_path) WHERE value_date IS NOT NULL
)
SELECT CAST(q AS DATE) AS quarter_start, source_system, currency, sum(closed)::BIGINT, sum(gbp) FILTER (closed = 1) AS closed_gbp,
       sum(final)::BIGINT, sum(gbp) FILTER (final = 1) AS final_gbp,
       coalesce(sum(gbp) FILTER (final = 1), 0) - coalesce(sum(gbp) FILTER (closed = 1), 0) AS change_gbp
FROM measured GROUP BY q, source_system, currency
