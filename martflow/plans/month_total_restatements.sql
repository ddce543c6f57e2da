WITH trusted AS (
    SELECT CAST(year(DATA_VENDA) AS INTEGER) AS ano_venda, CAST(month(DATA_VENDA) AS INTEGER) AS mes_venda, QTD_VENDA AS q, min(CAST(landed_at AS DATE)) AS landed_day
    FROM sheet_sales JOIN workbook_files USING (file_id)
    WHERE sheet_index = 0 AND starts_with(path, 'files/Base')
    GROUP BY ID_MARCA, MARCA, ID_LINHA, LINHA, CAST(DATA_VENDA AS DATE), QTD_VENDA, OBS, ano_venda, mes_venda
),
days AS (SELECT ano_venda, mes_venda, landed_day, count(*) AS added_rows, CAST(sum(q) AS BIGINT) AS added_qtd FROM trusted GROUP BY ALL)
SELECT ano_venda, mes_venda, landed_day, CAST(row_number() OVER m AS INTEGER) AS revision, added_rows, added_qtd, CAST(sum(added_qtd) OVER m AS BIGINT) AS total_qtd
FROM days WINDOW m AS (PARTITION BY ano_venda, mes_venda ORDER BY landed_day)
