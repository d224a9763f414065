, ranked AS (
  SELECT t, y, status, body, fetched_at >= TIMESTAMPTZ '2026-04-01 00:00:00+00' AS now,
         row_number() OVER (PARTITION BY t, y, fetched_at >= TIMESTAMPTZ '2026-04-01 00:00:00+00'
                            ORDER BY fetched_at DESC, CASE WHEN status = 200 THEN 0 ELSE 1 END, body ASC NULLS LAST) AS rn
  FROM lookup_replies
),
j AS (
  SELECT k.t, k.y, c.status AS old_status, c.body AS old_body, n.status AS new_status, n.body AS new_body,
         c.t IS NULL OR c.status IS NULL OR c.status IN (401, 429) OR c.status >= 500 AS called
  FROM lk_keys k
  LEFT JOIN (SELECT * FROM ranked WHERE rn = 1 AND NOT now) c ON k.t = c.t AND k.y IS NOT DISTINCT FROM c.y
  LEFT JOIN (SELECT * FROM ranked WHERE rn = 1 AND now) n ON k.t = n.t AND k.y IS NOT DISTINCT FROM n.y
)
SELECT t, y, CASE WHEN called THEN new_status ELSE old_status END AS status,
       CASE WHEN called THEN new_body ELSE old_body END AS body, called
FROM j
