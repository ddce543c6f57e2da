WITH raw AS (
    SELECT s.file_id, s.row_num, s.ID_MARCA, s.MARCA, s.ID_LINHA, s.LINHA, s.DATA_VENDA, s.QTD_VENDA, s.OBS
    FROM sheet_sales s JOIN workbook_files f ON s.file_id = f.file_id
    WHERE s.sheet_index = 0 AND starts_with(f.path, 'files/Base')
),
trusted_rows AS (
    SELECT ID_MARCA AS id_marca, MARCA AS marca, ID_LINHA AS id_linha, LINHA AS linha, QTD_VENDA AS qtd_venda,
           OBS AS obs, CAST(month(DATA_VENDA) AS INTEGER) AS mes_venda, CAST(year(DATA_VENDA) AS INTEGER) AS ano_venda,
           strftime(DATA_VENDA, '%Y-%m-%d') AS data_venda
    FROM raw
),
trusted AS (SELECT DISTINCT * FROM trusted_rows)
SELECT marca, data_venda, CAST(sum(qtd_venda) AS BIGINT) AS qtd_venda FROM trusted GROUP BY marca, data_venda
