-- Every document is ranked by arrival within its settlement.
{settlement_models}
, arrived AS (
  SELECT settlement_id, processor, trim(raw_account_id, ' ') AS account_id, gross_gbp, is_reconciled, landed_ts,
         row_number() OVER (PARTITION BY settlement_id ORDER BY landed_ts, file_path, line_no) AS n
  FROM raw JOIN landed_files USING (file_path) WHERE settlement_id IS NOT NULL AND is_reconciled IS NOT NULL
), failed AS (
  SELECT settlement_id, min(n) AS first_n, max(n) AS last_n FROM arrived WHERE NOT is_reconciled GROUP BY settlement_id
), resolved AS (
  SELECT settlement_id, min(a.landed_ts) AS resolved_ts
  FROM arrived a JOIN failed USING (settlement_id) WHERE a.is_reconciled AND a.n > last_n GROUP BY settlement_id
)
SELECT settlement_id, processor, account_id, gross_gbp, landed_ts AS failed_ts, resolved_ts,
       datediff('day', CAST(landed_ts AS DATE), CAST(coalesce(resolved_ts,
         (SELECT max(landed_ts) FROM raw JOIN landed_files USING (file_path))) AS DATE)) AS days_stuck
FROM failed JOIN arrived a USING (settlement_id) LEFT JOIN resolved USING (settlement_id) WHERE a.n = first_n
