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
m AS (SELECT marca, ano_venda, mes_venda, CAST(sum(qtd_venda) AS BIGINT) AS q FROM trusted
      WHERE ano_venda IS NOT NULL AND mes_venda IS NOT NULL GROUP BY ALL HAVING sum(qtd_venda) IS NOT NULL),
s AS (SELECT *, avg(q) OVER (PARTITION BY marca) AS mu, stddev_pop(q) OVER (PARTITION BY marca) AS sd FROM m)
SELECT marca, ano_venda, mes_venda, q AS qtd_venda, CASE WHEN sd <> 0 THEN (q - mu) / sd END AS z,
       coalesce(abs(CASE WHEN sd <> 0 THEN (q - mu) / sd END) > 3, false) AS flagged FROM s
