-- Islands of equal states: a state's place among all versions less its place among its own is constant in a run.
WITH log AS (
  SELECT version_id, version_ts, row_number() OVER (ORDER BY version_ts, version_id) AS seq,
         lead(version_ts) OVER (ORDER BY version_ts, version_id) AS next_ts
  FROM version_log WHERE committed
), states AS (
  SELECT v.*, log.seq, log.version_ts AS ts, log.next_ts,
         row_number() OVER (PARTITION BY account_id, seq ORDER BY account_name NULLS LAST, region NULLS LAST,
                            opened_date NULLS LAST, risk_band NULLS LAST) AS rn
  FROM account_versions v JOIN log USING (version_id) WHERE account_id IS NOT NULL
), runs AS (
  SELECT *, seq - row_number() OVER (PARTITION BY account_id, account_name, region, opened_date, risk_band ORDER BY seq) AS run
  FROM states WHERE rn = 1
)
SELECT account_id, arg_min(version_id, seq) AS first_version, account_name, region, opened_date, risk_band,
       min(ts) AS valid_from, max(struct_pack(seq := seq, next_ts := next_ts)).next_ts AS valid_to
FROM runs GROUP BY account_id, account_name, region, opened_date, risk_band, run
