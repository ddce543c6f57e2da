SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder,
       lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '\.([^.]*)$', 1)) AS extension,
       starts_with(path, 'files/Base') AS matched, count(*) AS n_files, CAST(sum(size_bytes) AS BIGINT) AS bytes
FROM workbook_files GROUP BY ALL
