SELECT 'palavras' AS mode, * FROM (WITH posts AS (
    SELECT id, arg_min_null(author_id, ingested_at) AS author_id, arg_min_null(text, ingested_at) AS text,
           arg_min_null(lang, ingested_at) AS lang, min(created_at) AS created_at, min(ingested_at) AS ingested_at
    FROM social_posts GROUP BY id
),
latest_user AS (
    SELECT id, arg_max_null(name, observed_at) AS name, arg_max_null(username, observed_at) AS username FROM social_users GROUP BY id
),
found AS (SELECT * FROM posts WHERE created_at >= TIMESTAMP '2024-07-01' - INTERVAL 7 DAY AND created_at < TIMESTAMP '2024-07-01' AND list_contains(regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}_]+', 0), 'belvária') AND list_contains(regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}_]+', 0), 'maquiagem') )
SELECT p.author_id, p.text, u.name FROM found p LEFT JOIN latest_user u ON p.author_id = u.id)
UNION ALL
SELECT '50' AS mode, * FROM (WITH posts AS (
    SELECT id, arg_min_null(author_id, ingested_at) AS author_id, arg_min_null(text, ingested_at) AS text,
           arg_min_null(lang, ingested_at) AS lang, min(created_at) AS created_at, min(ingested_at) AS ingested_at
    FROM social_posts GROUP BY id
),
latest_user AS (
    SELECT id, arg_max_null(name, observed_at) AS name, arg_max_null(username, observed_at) AS username FROM social_users GROUP BY id
),
found AS (SELECT * FROM posts WHERE created_at >= TIMESTAMP '2024-07-01' - INTERVAL 7 DAY AND created_at < TIMESTAMP '2024-07-01' AND list_contains(regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}_]+', 0), 'belvária') ORDER BY created_at DESC, TRY_CAST(id AS DECIMAL(38,0)) DESC NULLS LAST, id DESC LIMIT 50)
SELECT p.author_id, p.text, u.name FROM found p LEFT JOIN latest_user u ON p.author_id = u.id)
UNION ALL
SELECT 'portugues' AS mode, * FROM (WITH posts AS (
    SELECT id, arg_min_null(author_id, ingested_at) AS author_id, arg_min_null(text, ingested_at) AS text,
           arg_min_null(lang, ingested_at) AS lang, min(created_at) AS created_at, min(ingested_at) AS ingested_at
    FROM social_posts GROUP BY id
),
latest_user AS (
    SELECT id, arg_max_null(name, observed_at) AS name, arg_max_null(username, observed_at) AS username FROM social_users GROUP BY id
),
found AS (SELECT * FROM posts WHERE created_at >= TIMESTAMP '2024-07-01' - INTERVAL 7 DAY AND created_at < TIMESTAMP '2024-07-01' AND list_contains(regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}_]+', 0), 'belvária') AND lang = 'pt' )
SELECT p.author_id, p.text, u.name FROM found p LEFT JOIN latest_user u ON p.author_id = u.id)
