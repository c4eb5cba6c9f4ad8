-- Loaded card rows per month of posted_date.
WITH t AS (
  SELECT
    CASE WHEN posted_date IN ('', 'NULL', 'null') THEN NULL ELSE posted_date END AS pd,
    CASE WHEN gross_amount IN ('', 'NULL', 'null') THEN NULL ELSE gross_amount END AS ga
  FROM card_feed
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(pd, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND substr(pd, 7, 4) <> '0000'
         THEN CAST(try_strptime(pd, '%d/%m/%Y') AS DATE) END AS posted_date
  FROM t
  WHERE ga IS NULL OR (regexp_full_match(ga, '-?[0-9]{1,10}(\.[0-9]{1,3})?')
                       AND TRY_CAST(round(CAST(ga AS DECIMAL(13,3)), 2) AS DECIMAL(12,2)) IS NOT NULL)
)
SELECT CAST(date_trunc('month', posted_date) AS DATE) AS mth, count(*) AS n
FROM typed WHERE pd IS NULL OR posted_date IS NOT NULL
GROUP BY 1 ORDER BY 1 NULLS LAST
