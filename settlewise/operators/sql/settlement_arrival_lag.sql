-- Days from batch date to the landing day of the carrying file.
{settlement_models}
, j AS (SELECT CAST(datediff('day', r.batch_date, CAST(timezone('UTC', l.landed_ts) AS DATE)) AS INTEGER) AS lag_days,
               r.is_reconciled, r.gross_gbp
        FROM raw r JOIN landed_files l ON l.file_path = r.file_path WHERE r.batch_date IS NOT NULL)
SELECT lag_days, count(*) AS documents, count(*) FILTER (WHERE is_reconciled = false) AS unreconciled,
       CAST(sum(gross_gbp) AS DECIMAL(22,2)) AS gbp FROM j GROUP BY lag_days
