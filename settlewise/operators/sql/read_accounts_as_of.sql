-- Account rows of the committed version current at 2026-02-10 14:05 UTC.
WITH chosen AS (
  SELECT version_id FROM version_log
  WHERE committed AND version_ts <= TIMESTAMPTZ '2026-02-10 14:05:00+00'
  ORDER BY version_ts DESC, version_id DESC LIMIT 1
)
SELECT account_id, account_name, region, opened_date, risk_band
FROM account_versions WHERE version_id IN (SELECT version_id FROM chosen)
