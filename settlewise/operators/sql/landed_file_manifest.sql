-- Every landed file with the feed its path routes to.
{payment_models}
SELECT file_path,
       CASE WHEN regexp_full_match(file_path, '.*payments_source_a.*') THEN 'card'
            WHEN regexp_full_match(file_path, '.*payments_source_b.*') THEN 'bank'
            WHEN regexp_full_match(file_path, '.*accounts.*') THEN 'accounts'
            WHEN regexp_full_match(file_path, '.*settlements.*') THEN 'settlements' END AS feed,
       size_bytes, landed_ts
FROM landed_files
