WITH raw AS (
    SELECT s.file_id, s.row_num, s.ID_MARCA, s.MARCA, s.ID_LINHA, s.LINHA, s.DATA_VENDA, s.QTD_VENDA, s.OBS
    FROM sheet_sales s JOIN workbook_files f ON s.file_id = f.file_id
    WHERE s.sheet_index = 0 AND starts_with(f.path, 'files/Base')
),
t AS (SELECT *, CASE WHEN DATA_VENDA IS NULL THEN 'null_date'
        WHEN DATA_VENDA < TIMESTAMP '2019-01-01' OR DATA_VENDA >= TIMESTAMP '2024-01-01' THEN 'date_out_of_range'
        WHEN QTD_VENDA IS NULL THEN 'null_quantity' WHEN MARCA IS NULL OR trim(MARCA) = '' THEN 'null_brand' END AS reason
      FROM raw)
SELECT file_id, row_num, reason, ID_MARCA, MARCA, ID_LINHA, LINHA, DATA_VENDA, QTD_VENDA, OBS FROM t WHERE reason IS NOT NULL
