WITH trusted AS (
    SELECT DISTINCT s.ID_MARCA, s.MARCA, s.ID_LINHA, s.LINHA, s.QTD_VENDA, s.OBS, CAST(s.DATA_VENDA AS DATE) AS day
    FROM sheet_sales s JOIN workbook_files f ON s.file_id = f.file_id
    WHERE s.sheet_index = 0 AND starts_with(f.path, 'files/Base') AND s.DATA_VENDA IS NOT NULL
)
SELECT LINHA AS linha, CAST(year(day) AS INTEGER) AS ano_venda, MARCA AS marca,
       CAST(sum(QTD_VENDA) FILTER (month(day) = 1) AS BIGINT) AS qtd_01,
       CAST(sum(QTD_VENDA) FILTER (month(day) = 2) AS BIGINT) AS qtd_02,
       CAST(sum(QTD_VENDA) FILTER (month(day) = 3) AS BIGINT) AS qtd_03,
       CAST(sum(QTD_VENDA) FILTER (month(day) = 4) AS BIGINT) AS qtd_04,
       CAST(sum(QTD_VENDA) FILTER (month(day) = 5) AS BIGINT) AS qtd_05,
       CAST(sum(QTD_VENDA) FILTER (month(day) = 6) AS BIGINT) AS qtd_06,
       CAST(sum(QTD_VENDA) FILTER (month(day) = 7) AS BIGINT) AS qtd_07,
       CAST(sum(QTD_VENDA) FILTER (month(day) = 8) AS BIGINT) AS qtd_08,
       CAST(sum(QTD_VENDA) FILTER (month(day) = 9) AS BIGINT) AS qtd_09,
       CAST(sum(QTD_VENDA) FILTER (month(day) = 10) AS BIGINT) AS qtd_10,
       CAST(sum(QTD_VENDA) FILTER (month(day) = 11) AS BIGINT) AS qtd_11,
       CAST(sum(QTD_VENDA) FILTER (month(day) = 12) AS BIGINT) AS qtd_12,
       CAST(sum(QTD_VENDA) AS BIGINT) AS qtd_ano
FROM trusted GROUP BY 1, 2, 3
