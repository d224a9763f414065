SELECT t, y, count(*) AS replies, count(DISTINCT body) AS distinct_bodies,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM lookup_replies WHERE status = 200
GROUP BY t, y HAVING count(DISTINCT body) >= 2
