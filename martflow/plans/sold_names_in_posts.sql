WITH trusted AS (
    SELECT DISTINCT s.ID_MARCA, s.MARCA, s.ID_LINHA, s.LINHA, s.QTD_VENDA, s.OBS, CAST(s.DATA_VENDA AS DATE) AS day
    FROM sheet_sales s JOIN workbook_files f ON s.file_id = f.file_id
    WHERE s.sheet_index = 0 AND starts_with(f.path, 'files/Base')
),
pairs AS (
    SELECT lower(nfc_normalize(trim(MARCA))) AS marca_key, lower(nfc_normalize(trim(LINHA))) AS linha_key, CAST(sum(QTD_VENDA) AS BIGINT) AS qtd_venda
    FROM trusted WHERE trim(MARCA) <> '' AND trim(LINHA) <> '' GROUP BY ALL
),
posts AS (SELECT id, arg_max_null(author_id, ingested_at) AS author_id, arg_max_null(text, ingested_at) AS text FROM social_posts GROUP BY id),
texts AS (
    SELECT id, author_id, ' ' || array_to_string(regexp_extract_all(lower(nfc_normalize(text)), '[\p{L}\p{M}\p{N}_]+', 0), ' ') || ' ' AS words
    FROM posts WHERE text IS NOT NULL
),
names AS (
    SELECT name, ' ' || array_to_string(regexp_extract_all(name, '[\p{L}\p{M}\p{N}_]+', 0), ' ') || ' ' AS words
    FROM (SELECT marca_key AS name FROM pairs UNION SELECT linha_key FROM pairs)
),
found AS (SELECT t.id, t.author_id, n.name FROM names n JOIN texts t ON contains(t.words, n.words) WHERE trim(n.words) <> ''),
counts AS (
    SELECT p.marca_key, p.linha_key, count(*) AS n_posts, count(DISTINCT a.author_id) AS n_authors
    FROM pairs p JOIN found a ON a.name = p.marca_key JOIN found b ON b.id = a.id AND b.name = p.linha_key GROUP BY ALL
)
SELECT marca_key, linha_key, coalesce(n_posts, 0) AS n_posts, coalesce(n_authors, 0) AS n_authors, qtd_venda
FROM pairs LEFT JOIN counts USING (marca_key, linha_key)
