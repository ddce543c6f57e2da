WITH posts AS (
    SELECT id, arg_min_null(author_id, ingested_at) AS author_id, arg_min_null(text, ingested_at) AS text,
           arg_min_null(lang, ingested_at) AS lang, min(created_at) AS created_at, min(ingested_at) AS ingested_at
    FROM social_posts GROUP BY id
),
latest_user AS (
    SELECT id, arg_max_null(name, observed_at) AS name, arg_max_null(username, observed_at) AS username FROM social_users GROUP BY id
),
a AS (SELECT author_id, count(*) AS n_posts FROM posts
      WHERE author_id IS NOT NULL AND list_contains(regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}_]+', 0), 'belvária') GROUP BY author_id),
r AS (SELECT *, CAST(rank() OVER (ORDER BY n_posts DESC) AS INTEGER) AS rank FROM a)
SELECT r.author_id, r.n_posts, r.rank, u.username FROM r LEFT JOIN latest_user u ON r.author_id = u.id WHERE rank <= 20
