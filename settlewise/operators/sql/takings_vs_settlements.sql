-- Card takings and the last document of each settlement, by account and month.
{payment_models}
, latest AS (
  SELECT * FROM (
    {settlement_models}
    SELECT raw.*, trim(raw_account_id, ' ') AS account_id,
           row_number() OVER (PARTITION BY settlement_id ORDER BY landed_ts DESC, file_path DESC, line_no DESC) AS rn
    FROM raw JOIN landed_files USING (file_path) WHERE settlement_id IS NOT NULL)
  WHERE rn = 1 AND batch_date IS NOT NULL AND gross_gbp IS NOT NULL
), rows AS (
  SELECT trim(account_id, ' ') AS account_id, date_trunc('month', posted_date)::DATE AS month_start, gross_amount AS card,
         0 AS settled, 0 AS unreconciled
  FROM kept WHERE upper(currency) = 'GBP' AND status IN ('settled', 'reversed') AND posted_date IS NOT NULL AND gross_amount IS NOT NULL
  UNION ALL
  SELECT account_id, date_trunc('month', batch_date)::DATE, 0, gross_gbp, CASE WHEN NOT is_reconciled THEN gross_gbp ELSE 0 END FROM latest
), months AS (
  SELECT account_id, month_start, sum(card) AS card_gbp, sum(settled) AS settled_gbp, sum(unreconciled) AS unreconciled_gbp
  FROM rows GROUP BY account_id, month_start
)
SELECT *, card_gbp - settled_gbp AS gap_gbp,
       sum(card_gbp - settled_gbp) OVER (PARTITION BY account_id ORDER BY month_start) AS running_gap_gbp
FROM months
