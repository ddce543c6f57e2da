WITH raw AS (
    SELECT s.file_id, s.row_num, s.ID_MARCA, s.MARCA, s.ID_LINHA, s.LINHA, s.DATA_VENDA, s.QTD_VENDA, s.OBS
    FROM sheet_sales s JOIN workbook_files f ON s.file_id = f.file_id
    WHERE s.sheet_index = 0 AND starts_with(f.path, 'files/Base')
),
fp AS (SELECT r.file_id, f.path,
              list_sort(list({'a': ID_MARCA, 'b': MARCA, 'c': ID_LINHA, 'd': LINHA, 'e': DATA_VENDA, 'f': QTD_VENDA, 'g': OBS})) AS rows
       FROM raw r JOIN workbook_files f ON r.file_id = f.file_id GROUP BY r.file_id, f.path)
SELECT a.file_id, b.file_id AS other_file_id, a.path, b.path AS other_path
FROM fp a JOIN fp b ON a.file_id < b.file_id AND a.rows IS NOT DISTINCT FROM b.rows
