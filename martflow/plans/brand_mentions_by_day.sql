WITH posts AS (
    SELECT id, arg_min_null(author_id, ingested_at) AS author_id, arg_min_null(text, ingested_at) AS text,
           arg_min_null(lang, ingested_at) AS lang, min(created_at) AS created_at, min(ingested_at) AS ingested_at
    FROM social_posts GROUP BY id
)
SELECT CAST(created_at AS DATE) AS day, lang, count(*) AS n_posts, count(DISTINCT author_id) AS n_authors
FROM posts WHERE list_contains(regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}_]+', 0), 'belvária') GROUP BY ALL
