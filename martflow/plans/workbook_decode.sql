-- The landed cell table holds what each workbook's first sheet shows.
SELECT file_id, row_num, ID_MARCA, MARCA, ID_LINHA, LINHA, DATA_VENDA, QTD_VENDA, OBS
FROM sheet_sales
WHERE sheet_index = 0 AND file_id IN (SELECT file_id FROM workbook_bytes)
