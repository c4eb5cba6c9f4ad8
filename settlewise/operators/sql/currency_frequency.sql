-- Loaded card rows per currency spelling.
WITH t AS (
  SELECT
    CASE WHEN posted_date IN ('', 'NULL', 'null') THEN NULL ELSE posted_date END AS pd,
    CASE WHEN gross_amount IN ('', 'NULL', 'null') THEN NULL ELSE gross_amount END AS ga,
    CASE WHEN currency IN ('', 'NULL', 'null') THEN NULL ELSE currency END AS currency
  FROM card_feed
), card AS (
  SELECT * FROM t
  WHERE (pd IS NULL OR (regexp_full_match(pd, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND substr(pd, 7, 4) <> '0000'
                        AND try_strptime(pd, '%d/%m/%Y') IS NOT NULL))
    AND (ga IS NULL OR (regexp_full_match(ga, '-?[0-9]{1,10}(\.[0-9]{1,3})?')
                        AND TRY_CAST(round(CAST(ga AS DECIMAL(13,3)), 2) AS DECIMAL(12,2)) IS NOT NULL))
)
SELECT currency, count(*) AS n FROM card GROUP BY currency ORDER BY n DESC
