-- Files, lines and rejected lines per feed and UTC landing day.
{payment_models}
, per_file AS (
  SELECT 'card' AS feed, file_path, count(*) AS lines,
         count(*) FILTER (WHERE NOT ((pd IS NULL OR posted_date IS NOT NULL) AND (ga IS NULL OR gross_amount IS NOT NULL)))
           AS rejected
  FROM card_typed GROUP BY file_path
  UNION ALL
  SELECT 'bank', file_path, count(*),
         count(*) FILTER (WHERE NOT ((vd IS NULL OR value_date IS NOT NULL) AND (amt IS NULL OR amount_minor_units IS NOT NULL)))
  FROM bank_typed GROUP BY file_path
  UNION ALL
  SELECT 'accounts', file_path, count(*), count(*) FILTER (WHERE NOT (od IS NULL OR opened_date IS NOT NULL))
  FROM acc_typed GROUP BY file_path
  UNION ALL
  SELECT 'settlements', l.file_path, count(*),
         count(*) FILTER (WHERE NOT regexp_full_match(l.payload, '\s*') AND d.payload IS NULL)
  FROM settlement_docs l LEFT JOIN (SELECT file_path, line_no, payload FROM docs) d
    ON d.file_path = l.file_path AND d.line_no = l.line_no
  GROUP BY l.file_path)
SELECT p.feed, CAST(timezone('UTC', f.landed_ts) AS DATE) AS landed_date, count(DISTINCT p.file_path) AS files,
       CAST(sum(p.lines) AS BIGINT) AS lines, CAST(sum(p.rejected) AS BIGINT) AS rejected
FROM per_file p JOIN landed_files f ON f.file_path = p.file_path
GROUP BY 1, 2
