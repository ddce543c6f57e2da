WITH posts AS (
    SELECT id, arg_max_null(text, ingested_at) AS text, arg_max_null(lang, ingested_at) AS lang, arg_max_null(created_at, ingested_at) AS created_at
    FROM social_posts GROUP BY id
),
found AS (
    SELECT m.mode, p.id, CAST(p.created_at AS DATE) AS day
    FROM posts p JOIN search_modes m
      ON list_has_all(regexp_extract_all(lower(p.text), '[\p{L}\p{M}\p{N}_]+', 0), list_transform(m.terms, lambda x: lower(x))) AND (m.lang IS NULL OR p.lang = m.lang)
),
returned AS (
    SELECT DISTINCT mode, unnest(from_json(json_extract(body, '$.data'), '[{"id":"VARCHAR"}]')).id AS id
    FROM (SELECT * FROM search_responses WHERE (status IS NULL OR status = 200) AND coalesce(json_valid(body), false))
    WHERE json_type(body) = 'OBJECT'
)
SELECT f.mode, f.day, count(*) AS n_matching, count(r.id) AS n_returned, count(r.id) / count(*) AS coverage
FROM found f LEFT JOIN returned r ON f.mode = r.mode AND f.id = r.id
GROUP BY f.mode, f.day
