-- Conservation tests whose counts differ.
{payment_models}
, c AS (SELECT (SELECT count(*) FROM fct_payments) AS fct, (SELECT count(*) FROM unioned) AS uni,
               (SELECT count(*) FROM stg_card) AS card, (SELECT count(*) FROM stg_bank) AS bank)
SELECT * FROM (
  SELECT 'fact_matches_source' AS check_name, fct AS output_rows, uni AS input_rows FROM c
  UNION ALL SELECT 'union_did_not_fan_out', uni, card + bank FROM c)
WHERE output_rows <> input_rows
