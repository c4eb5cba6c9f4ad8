-- Each raw bank status, its frequency and mapped status.
{payment_models}
SELECT settlement_status, count(*) AS n,
       CASE settlement_status WHEN 'SETTLED' THEN 'settled' WHEN 'UNSETTLED' THEN 'pending'
                              WHEN 'RETURNED' THEN 'failed' END AS mapped_status,
       settlement_status IS NULL OR settlement_status NOT IN ('SETTLED', 'UNSETTLED', 'RETURNED') AS unmapped
FROM raw_bank GROUP BY settlement_status
