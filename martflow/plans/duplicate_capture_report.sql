SELECT id, count(*) AS captures, count(DISTINCT ingested_at) AS distinct_captures,
       min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM social_posts GROUP BY id HAVING count(*) >= 2
