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
trusted AS (SELECT DISTINCT * FROM trusted_rows),
m AS (SELECT linha, ano_venda, mes_venda, CAST(sum(qtd_venda) AS BIGINT) AS q, ano_venda * 12 + mes_venda - 1 AS mi
      FROM trusted WHERE ano_venda IS NOT NULL GROUP BY linha, ano_venda, mes_venda)
SELECT a.linha, a.ano_venda, a.mes_venda, a.q AS qtd_venda,
       CAST((SELECT coalesce(sum(coalesce(b.q, 0)), 0) FROM m b WHERE b.linha IS NOT DISTINCT FROM a.linha AND b.mi BETWEEN a.mi - 2 AND a.mi) / 3.0 AS DOUBLE) AS avg_3m
FROM m a
