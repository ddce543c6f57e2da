WITH posts AS (
    SELECT id, arg_min_null(author_id, ingested_at) AS author_id, arg_min_null(text, ingested_at) AS text,
           arg_min_null(lang, ingested_at) AS lang, min(created_at) AS created_at, min(ingested_at) AS ingested_at
    FROM social_posts GROUP BY id
),
r AS (SELECT lang, id, created_at, CAST(row_number() OVER (PARTITION BY lang ORDER BY created_at DESC,
        TRY_CAST(id AS DECIMAL(38,0)) DESC NULLS LAST, id DESC) AS INTEGER) AS rank FROM posts)
SELECT * FROM r WHERE rank <= 10
