WITH raw AS (
    SELECT s.file_id, s.row_num, s.ID_MARCA, s.MARCA, s.ID_LINHA, s.LINHA, s.DATA_VENDA, s.QTD_VENDA, s.OBS
    FROM sheet_sales s JOIN workbook_files f ON s.file_id = f.file_id
    WHERE s.sheet_index = 0 AND starts_with(f.path, 'files/Base')
),
k AS (SELECT ID_MARCA AS id_marca, CASE WHEN trim(MARCA) = '' THEN NULL ELSE lower(nfc_normalize(trim(MARCA))) END AS brand_key FROM raw),
p AS (SELECT id_marca, brand_key, count(*) AS n_rows FROM k WHERE id_marca IS NOT NULL AND brand_key IS NOT NULL GROUP BY ALL),
c AS (SELECT *, count(*) OVER (PARTITION BY id_marca) AS kpi, count(*) OVER (PARTITION BY brand_key) AS ipk FROM p)
SELECT id_marca, brand_key, n_rows FROM c WHERE kpi > 1 OR ipk > 1
