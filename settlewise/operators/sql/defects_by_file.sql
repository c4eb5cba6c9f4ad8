-- Per card file: lines, rejects and raw defects of its loaded lines.
{payment_models}
, flagged AS (
  SELECT *, (pd IS NULL OR posted_date IS NOT NULL) AND (ga IS NULL OR gross_amount IS NOT NULL) AS loaded FROM card_typed),
repeated AS (SELECT txn_id FROM flagged WHERE loaded AND txn_id IS NOT NULL GROUP BY txn_id HAVING count(*) > 1)
SELECT file_path, count(*) AS lines, count(*) FILTER (WHERE NOT loaded) AS rejected,
       count(*) FILTER (WHERE loaded AND currency <> upper(currency)) AS mixed_case_currency,
       count(*) FILTER (WHERE loaded AND account_id <> trim(account_id, ' ')) AS padded_account,
       count(*) FILTER (WHERE loaded AND txn_id IN (SELECT txn_id FROM repeated)) AS repeated_id,
       count(*) FILTER (WHERE loaded AND gross_amount < 0 AND status <> 'reversed') AS negative_not_reversed,
       count(*) FILTER (WHERE loaded AND posted_date > DATE '2026-03-31') AS after_period
FROM flagged GROUP BY file_path
