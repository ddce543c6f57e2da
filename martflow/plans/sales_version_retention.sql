WITH matched AS (SELECT file_id, CAST(year(landed_at) AS INTEGER) AS landed_year FROM workbook_files WHERE starts_with(path, 'files/Base'))
SELECT y.landed_year, count(s.file_id) AS n_rows, CAST(sum(s.QTD_VENDA) AS BIGINT) AS qtd_venda, 1 AS versions_left
FROM (SELECT DISTINCT landed_year FROM matched) y
JOIN matched m ON m.landed_year <= y.landed_year
LEFT JOIN sheet_sales s ON s.file_id = m.file_id AND s.sheet_index = 0
GROUP BY y.landed_year
