WITH posts AS (
    SELECT id, arg_min_null(author_id, ingested_at) AS author_id, arg_min_null(text, ingested_at) AS text,
           arg_min_null(lang, ingested_at) AS lang, min(created_at) AS created_at, min(ingested_at) AS ingested_at
    FROM social_posts GROUP BY id
),
latest_user AS (
    SELECT id, arg_max_null(name, observed_at) AS name, arg_max_null(username, observed_at) AS username FROM social_users GROUP BY id
)
SELECT p.id, p.author_id, p.text, u.name FROM posts p LEFT JOIN latest_user u ON p.author_id = u.id
