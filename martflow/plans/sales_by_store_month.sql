WITH raw AS (
    SELECT s.*, f.path, f.landed_at FROM sheet_sales s JOIN workbook_files f ON s.file_id = f.file_id
    WHERE s.sheet_index = 0 AND starts_with(f.path, 'files/Base')
),
stores AS (
    SELECT *, regexp_extract(path, '[^/]*$') AS name FROM raw
),
kept AS (
    SELECT DISTINCT
        TRY_CAST(CASE WHEN contains(name, 'loja ') THEN regexp_extract(name, 'loja ([0-9]+)', 1)
                      ELSE regexp_extract(name, '^[^_]*_([0-9]+)_', 1) END AS BIGINT) AS store,
        ID_MARCA, MARCA, ID_LINHA, LINHA, QTD_VENDA, OBS, CAST(DATA_VENDA AS DATE) AS day
    FROM stores
)
SELECT store, CAST(year(day) AS INTEGER) AS ano_venda, CAST(month(day) AS INTEGER) AS mes_venda, CAST(sum(QTD_VENDA) AS BIGINT) AS qtd_venda
FROM kept GROUP BY ALL
