, latest AS (
  SELECT t, y, status FROM (
    SELECT t, y, status, row_number() OVER (PARTITION BY t, y ORDER BY fetched_at DESC, CASE WHEN status = 200 THEN 0 ELSE 1 END, body ASC NULLS LAST) AS rn
    FROM lookup_replies) s WHERE rn = 1
),
j AS (
  SELECT k.t, k.y, l.t AS lt, l.status FROM lk_keys k LEFT JOIN latest l ON k.t = l.t AND k.y IS NOT DISTINCT FROM l.y
)
SELECT t, y, CASE WHEN lt IS NULL THEN 'missing' ELSE 'retry' END AS reason
FROM j WHERE lt IS NULL OR status IS NULL OR status IN (401, 429) OR status >= 500
