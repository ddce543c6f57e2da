WITH ids AS (
    SELECT id AS user_id FROM social_users WHERE id IS NOT NULL GROUP BY id HAVING arg_max_null(description, observed_at) IS NULL
),
bodies AS (SELECT body FROM search_responses WHERE coalesce(json_valid(body), false) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'),
authors AS (SELECT unnest(from_json(json_extract(body, '$.data'), '[{"author_id":"VARCHAR"}]')).author_id AS id FROM bodies),
listed AS (SELECT unnest(from_json(json_extract(body, '$.includes.users'), '[{"id":"VARCHAR"}]')).id AS id FROM bodies)
SELECT user_id,
       (SELECT count(*) FROM social_users u WHERE u.id = user_id) AS n_profiles,
       (SELECT count(*) FROM social_posts p WHERE p.author_id = user_id) AS n_posts,
       (SELECT count(*) FROM authors a WHERE a.id = user_id) AS n_reply_posts,
       (SELECT count(*) FROM listed l WHERE l.id = user_id) AS n_reply_users
FROM ids
