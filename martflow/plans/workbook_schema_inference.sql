WITH matched AS (
    SELECT file_id, CASE WHEN starts_with(sheet_names[1], 'Resumo') THEN ['MARCA', 'LINHA', 'DATA_VENDA', 'QTD_VENDA'] ELSE header END AS names
    FROM workbook_files SEMI JOIN workbook_bytes USING (file_id)
    WHERE starts_with(path, 'files/Base')
),
named AS (SELECT DISTINCT file_id, upper(unnest(names)) AS column_name FROM matched),
cells AS (
    SELECT sum(CASE WHEN ID_MARCA IS NOT NULL THEN 1 ELSE 0 END) AS ID_MARCA, count(MARCA) AS MARCA, count(ID_LINHA) AS ID_LINHA,
           count(LINHA) AS LINHA, count(DATA_VENDA) AS DATA_VENDA, count(QTD_VENDA) AS QTD_VENDA, count(OBS) AS OBS
    FROM sheet_sales SEMI JOIN matched USING (file_id)
    WHERE sheet_index = 0
),
filled AS (UNPIVOT (SELECT * REPLACE (CAST(ID_MARCA AS BIGINT) AS ID_MARCA) FROM cells) ON COLUMNS(*) INTO NAME column_name VALUE n_values)
SELECT column_name,
       CASE WHEN n_values = 0 OR column_name IN ('MARCA', 'LINHA', 'OBS') THEN 'string' WHEN column_name = 'DATA_VENDA' THEN 'timestamp_ntz' ELSE 'bigint' END AS type,
       count(*) AS n_files, any_value(n_values) AS n_values
FROM named JOIN filled USING (column_name)
GROUP BY column_name, n_values
