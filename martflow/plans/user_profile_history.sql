WITH s AS (SELECT DISTINCT ON (id, observed_at) * FROM social_users),
c AS (SELECT *, row_number() OVER w = 1 AS first,
        (name IS DISTINCT FROM lag(name) OVER w) OR (username IS DISTINCT FROM lag(username) OVER w)
        OR (description IS DISTINCT FROM lag(description) OVER w) AS chg
      FROM s WINDOW w AS (PARTITION BY id ORDER BY observed_at)),
k AS (SELECT * FROM c WHERE first OR chg)
SELECT id, observed_at AS valid_from, lead(observed_at) OVER (PARTITION BY id ORDER BY observed_at) AS valid_to,
       name, username, description, lead(observed_at) OVER (PARTITION BY id ORDER BY observed_at) IS NULL AS is_current
FROM k
