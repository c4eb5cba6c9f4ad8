-- Rows per committed version of the account history.
SELECT l.version_id, l.version_ts, l.operation, count(v.version_id) AS row_count
FROM version_log l LEFT JOIN account_versions v ON v.version_id = l.version_id
WHERE l.committed
GROUP BY l.version_id, l.version_ts, l.operation
ORDER BY l.version_id
