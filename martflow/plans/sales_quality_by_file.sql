WITH raw AS (
    SELECT s.file_id, s.row_num, s.ID_MARCA, s.MARCA, s.ID_LINHA, s.LINHA, s.DATA_VENDA, s.QTD_VENDA, s.OBS
    FROM sheet_sales s JOIN workbook_files f ON s.file_id = f.file_id
    WHERE s.sheet_index = 0 AND starts_with(f.path, 'files/Base')
)
SELECT file_id, count(*) AS n_rows, count(*) FILTER (WHERE DATA_VENDA IS NULL) AS null_date,
       count(*) FILTER (WHERE QTD_VENDA IS NULL) AS null_qty, count(*) FILTER (WHERE MARCA IS NULL) AS null_brand,
       count(*) FILTER (WHERE ID_MARCA IS NULL) AS null_id, count(*) FILTER (WHERE QTD_VENDA < 0) AS negative_qty,
       count(*) FILTER (WHERE trim(MARCA) = '') AS blank_brand, count(*) FILTER (WHERE MARCA <> trim(MARCA)) AS padded_brand
FROM raw GROUP BY file_id
