WITH posts AS (
    SELECT id, arg_min_null(author_id, ingested_at) AS author_id, arg_min_null(text, ingested_at) AS text,
           arg_min_null(lang, ingested_at) AS lang, min(created_at) AS created_at, min(ingested_at) AS ingested_at
    FROM social_posts GROUP BY id
),
t AS (SELECT *, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}_]+', 0) AS toks FROM posts)
SELECT m.mode, CAST(t.created_at AS DATE) AS day, count(*) AS n_posts
FROM t JOIN search_modes m ON list_has_all(t.toks, list_transform(m.terms, lambda x: lower(x))) AND (m.lang IS NULL OR t.lang = m.lang)
GROUP BY ALL
