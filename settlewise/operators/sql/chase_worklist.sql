-- Open settlements per trimmed account, from documents that load (valid JSON, no repeated key).
WITH lines AS (
  SELECT payload FROM settlement_docs WHERE NOT regexp_full_match(payload, '\s*')
), docs AS (
  SELECT payload FROM lines
  WHERE json_valid(payload)
    AND (json_type(payload) <> 'OBJECT' OR (
          len(json_keys(payload)) = len(list_distinct(json_keys(payload)))
      AND coalesce(len(json_keys(payload, '$.batch')) = len(list_distinct(json_keys(payload, '$.batch'))), true)
      AND coalesce(len(json_keys(payload, '$.account')) = len(list_distinct(json_keys(payload, '$.account'))), true)
      AND coalesce(len(json_keys(payload, '$.amounts')) = len(list_distinct(json_keys(payload, '$.amounts'))), true)
      AND coalesce(len(json_keys(payload, '$.meta')) = len(list_distinct(json_keys(payload, '$.meta'))), true)))
), s AS (
  SELECT CASE WHEN json_type(payload) = 'OBJECT' THEN trim(payload->>'$.account.id', ' ') END AS account_id,
         CASE WHEN json_type(payload) = 'OBJECT' THEN TRY_CAST(payload->>'$.batch.batch_date' AS DATE) END AS batch_date,
         CASE WHEN json_type(payload) = 'OBJECT' THEN TRY_CAST(payload->>'$.amounts.gross' AS DECIMAL(12,2)) END AS gross_gbp,
         CASE WHEN json_type(payload) = 'OBJECT' THEN TRY_CAST(payload->>'$.reconciled' AS BOOLEAN) END AS is_reconciled
  FROM docs
), f AS (
  SELECT *, datediff('day', batch_date, (SELECT max(batch_date) FROM s)) AS days_outstanding FROM s
), per AS (
  SELECT account_id, count(*) AS open_settlements, CAST(sum(gross_gbp) AS DECIMAL(22,2)) AS gbp_stuck,
         CAST(max(days_outstanding) AS INTEGER) AS oldest_days,
         CAST(sum(gross_gbp * days_outstanding) AS DECIMAL(30,2)) AS exposure_gbp_days
  FROM f WHERE is_reconciled = false GROUP BY account_id
), tot AS (SELECT sum(gbp_stuck) AS total FROM per)
SELECT account_id, open_settlements, gbp_stuck,
       CAST(CAST((2000 * CAST(gbp_stuck * 100 AS HUGEINT) + CAST(total * 100 AS HUGEINT))
                 // (2 * CAST(total * 100 AS HUGEINT)) AS DECIMAL(10,0)) / 10 AS DECIMAL(4,1)) AS share_pct,
       oldest_days, exposure_gbp_days
FROM per, tot
ORDER BY gbp_stuck DESC NULLS LAST, account_id
