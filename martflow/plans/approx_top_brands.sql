WITH raw AS (
    SELECT s.file_id, s.row_num, s.ID_MARCA, s.MARCA, s.ID_LINHA, s.LINHA, s.DATA_VENDA, s.QTD_VENDA, s.OBS
    FROM sheet_sales s JOIN workbook_files f ON s.file_id = f.file_id
    WHERE s.sheet_index = 0 AND starts_with(f.path, 'files/Base')
),
k AS (SELECT CASE WHEN trim(MARCA) = '' THEN NULL ELSE lower(nfc_normalize(trim(MARCA))) END AS brand_key FROM raw)
SELECT brand_key, CAST(count(*) AS DOUBLE) AS est_rows FROM k WHERE brand_key IS NOT NULL GROUP BY brand_key
HAVING count(*) >= 0.01 * (SELECT count(*) FROM raw)
