WITH f AS (
    SELECT file_id, list_position(sheet_names, 'Resumo') - 1 AS si FROM workbook_files
    WHERE list_contains(sheet_names, 'Resumo') AND len(sheet_names) = 2)
SELECT s.file_id, s.LINHA AS linha,
       CAST(sum(CASE WHEN s.sheet_index = f.si THEN s.QTD_VENDA END) AS BIGINT) AS summary_qtd,
       CAST(sum(CASE WHEN s.sheet_index = 1 - f.si THEN s.QTD_VENDA END) AS BIGINT) AS detail_qtd,
       CAST(sum(CASE WHEN s.sheet_index = f.si THEN s.QTD_VENDA END) - sum(CASE WHEN s.sheet_index = 1 - f.si THEN s.QTD_VENDA END) AS BIGINT) AS diff
FROM sheet_sales s JOIN f ON s.file_id = f.file_id WHERE s.sheet_index IN (f.si, 1 - f.si) GROUP BY s.file_id, s.LINHA
