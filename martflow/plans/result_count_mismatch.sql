WITH r AS (SELECT DISTINCT * FROM search_responses),
parsed AS (
    SELECT *, CASE
        WHEN (status IS NOT NULL AND status <> 200) OR body IS NULL OR NOT coalesce(json_valid(body), false)
             OR json_type(body) <> 'OBJECT'
             OR (json_type(body, '$.data') IS NULL AND json_type(body, '$.meta') IS NULL)
            THEN 'failed'
        WHEN coalesce(json_type(body, '$.data'), 'NULL') = 'NULL' OR json_array_length(body, '$.data') = 0 THEN 'empty'
        ELSE 'ok' END AS label
    FROM r
),
ok AS (SELECT * FROM parsed WHERE label = 'ok'),
u AS (SELECT response_id, CAST(json_extract(body, '$.meta.result_count') AS INTEGER) AS result_count,
             CAST(coalesce(json_array_length(body, '$.data'), 0) AS INTEGER) AS n_posts
      FROM parsed WHERE label IN ('ok', 'empty'))
SELECT * FROM u WHERE result_count IS NULL OR result_count <> n_posts
