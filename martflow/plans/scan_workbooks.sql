SELECT f.path, s.ID_MARCA, s.MARCA, s.ID_LINHA, s.LINHA, s.DATA_VENDA, s.QTD_VENDA, s.OBS
FROM sheet_sales s JOIN workbook_files f ON s.file_id = f.file_id WHERE s.sheet_index = 0
