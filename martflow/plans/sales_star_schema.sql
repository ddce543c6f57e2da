WITH raw AS (
    SELECT s.*, f.path, f.landed_at FROM sheet_sales s JOIN workbook_files f ON s.file_id = f.file_id
    WHERE s.sheet_index = 0 AND starts_with(f.path, 'files/Base')
),
trusted AS (
    SELECT DISTINCT ID_MARCA, MARCA, ID_LINHA, LINHA, QTD_VENDA, OBS, strftime(DATA_VENDA, '%Y-%m-%d') AS data_venda FROM raw
),
brands AS (
    SELECT MARCA, row_number() OVER (ORDER BY day, MARCA) AS no
    FROM (SELECT MARCA, min(CAST(landed_at AS DATE)) AS day FROM raw WHERE MARCA IS NOT NULL GROUP BY MARCA)
),
lines AS (
    SELECT LINHA, row_number() OVER (ORDER BY day, LINHA) AS no
    FROM (SELECT LINHA, min(CAST(landed_at AS DATE)) AS day FROM raw WHERE LINHA IS NOT NULL GROUP BY LINHA)
)
SELECT coalesce(b.no, 0) AS marca_no, coalesce(l.no, 0) AS linha_no, t.data_venda, count(*) AS n_rows, CAST(sum(t.QTD_VENDA) AS BIGINT) AS qtd_venda
FROM trusted t LEFT JOIN brands b ON t.MARCA = b.MARCA LEFT JOIN lines l ON t.LINHA = l.LINHA
GROUP BY ALL
