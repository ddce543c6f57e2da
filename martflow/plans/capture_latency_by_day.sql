WITH p AS (
    SELECT id, min(created_at) AS created_at, min(ingested_at) AS ing FROM social_posts GROUP BY id),
l AS (SELECT CAST(created_at AS DATE) AS day,
             CAST(floor(epoch(ing) - epoch(created_at)) AS BIGINT) AS lat FROM p),
o AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY lat) AS rn, count(*) OVER (PARTITION BY day) AS n FROM l)
SELECT day, max(n) AS n_posts, max(lat) FILTER (WHERE rn = CAST(ceil(0.5 * n) AS BIGINT)) AS p50_s,
       max(lat) FILTER (WHERE rn = CAST(ceil(0.95 * n) AS BIGINT)) AS p95_s, max(lat) AS max_s
FROM o GROUP BY day
