WITH posts AS (
    SELECT id, arg_max_null(author_id, ingested_at) AS author_id, arg_max_null(created_at, ingested_at) AS created_at FROM social_posts GROUP BY id
),
users AS (SELECT id, observed_at, any_value(name) AS name, any_value(username) AS username FROM social_users GROUP BY id, observed_at)
SELECT p.id, p.author_id, p.created_at, u.name, u.username, u.observed_at
FROM posts p ASOF LEFT JOIN users u ON p.author_id = u.id AND p.created_at >= u.observed_at
