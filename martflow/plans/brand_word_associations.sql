WITH posts AS (
    SELECT id, arg_max_null(text, ingested_at) AS text, arg_max_null(lang, ingested_at) AS lang FROM social_posts GROUP BY id
),
words AS (
    SELECT lang, list_distinct(regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}_]+', 0)) AS tokens FROM posts WHERE text IS NOT NULL
),
marked AS (SELECT lang, tokens, list_contains(tokens, 'belvária') AS named FROM words),
totals AS (SELECT lang, count(*) AS n, count(*) FILTER (named) AS n_named FROM marked GROUP BY lang),
pairs AS (SELECT lang, named, unnest(tokens) AS token FROM marked),
counts AS (
    SELECT lang, token, count(*) FILTER (named) AS a, count(*) FILTER (NOT named) AS b FROM pairs WHERE token <> 'belvária' GROUP BY lang, token
),
tables AS (
    SELECT c.lang, c.token, c.a, c.b, t.n_named - c.a AS c, t.n - t.n_named - c.b AS d, t.n
    FROM counts c JOIN totals t ON c.lang IS NOT DISTINCT FROM t.lang
)
SELECT lang, token, a AS n_with, b AS n_without,
       CAST(n AS DOUBLE) * (a * d - b * c) * abs(a * d - b * c)
       / nullif(CAST(a + b AS DOUBLE) * (c + d) * (a + c) * (b + d), 0) AS score
FROM tables
