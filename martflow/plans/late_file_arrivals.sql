WITH raw AS (
    SELECT s.file_id, s.row_num, s.ID_MARCA, s.MARCA, s.ID_LINHA, s.LINHA, s.DATA_VENDA, s.QTD_VENDA, s.OBS
    FROM sheet_sales s JOIN workbook_files f ON s.file_id = f.file_id
    WHERE s.sheet_index = 0 AND starts_with(f.path, 'files/Base')
),
n AS (SELECT f.file_id, f.path, f.landed_at, max(r.DATA_VENDA) AS newest_sale
      FROM raw r JOIN workbook_files f ON r.file_id = f.file_id
      WHERE r.DATA_VENDA IS NOT NULL AND r.DATA_VENDA <= f.landed_at GROUP BY ALL)
SELECT file_id, path, landed_at, newest_sale,
       CAST(floor((epoch(landed_at) - epoch(newest_sale)) / 86400) AS INTEGER) AS lag_days,
       floor((epoch(landed_at) - epoch(newest_sale)) / 86400) > 31 AS late
FROM n
