WITH raw AS (
    SELECT s.*, f.path, f.landed_at FROM sheet_sales s JOIN workbook_files f ON s.file_id = f.file_id
    WHERE s.sheet_index = 0 AND starts_with(f.path, 'files/Base')
),
trusted AS (
    SELECT ID_MARCA, MARCA, ID_LINHA, LINHA, QTD_VENDA, OBS, CAST(DATA_VENDA AS DATE) AS day,
           bool_and(starts_with(path, 'files/Base_old/') OR contains(path, ' - Copia')) AS lost
    FROM raw GROUP BY ALL
)
SELECT CAST(year(day) AS INTEGER) AS ano_venda, CAST(month(day) AS INTEGER) AS mes_venda, count(*) FILTER (lost) AS removed_rows,
       CAST(sum(QTD_VENDA) AS BIGINT) AS old_qtd, CAST(sum(QTD_VENDA) FILTER (NOT lost) AS BIGINT) AS new_qtd
FROM trusted GROUP BY ALL HAVING count(*) FILTER (lost) > 0
