-- Each re-sent card txn_id with its copies and the kept copy.
{payment_models}
, stats AS (SELECT txn_id, count(*) AS copies, count(DISTINCT posted_date) AS distinct_dates,
                   count(DISTINCT gross_amount) AS distinct_amounts, count(DISTINCT file_path) AS files,
                   sum(gross_amount) AS total
            FROM raw_card WHERE txn_id IS NOT NULL GROUP BY txn_id HAVING count(*) > 1)
SELECT s.txn_id, s.copies, s.distinct_dates, s.distinct_amounts, s.files, k.posted_date AS kept_posted_date,
       k.gross_amount AS kept_amount, CAST(coalesce(s.total, 0) - coalesce(k.gross_amount, 0) AS DECIMAL(22,2)) AS dropped_gbp
FROM stats s JOIN kept k ON k.txn_id = s.txn_id
