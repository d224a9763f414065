, ch AS (SELECT DISTINCT * FROM catalog_changes WHERE op IN ('upsert', 'delete')),
k AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY movieId, changed_at ORDER BY CASE WHEN op = 'delete' THEN 0 ELSE 1 END,
                                 title ASC NULLS LAST, genres ASC NULLS LAST) AS rn
    FROM ch) s WHERE rn = 1
),
tl AS (
  SELECT movieId, title, genres, CAST(NULL AS TIMESTAMPTZ) AS valid_from, 'upsert' AS op FROM movies_keyed
  UNION ALL
  SELECT movieId, COALESCE(title, 'Unknown'), COALESCE(genres, ''), changed_at, op FROM k
),
v AS (SELECT *, lead(valid_from) OVER (PARTITION BY movieId ORDER BY valid_from ASC NULLS FIRST) AS valid_to FROM tl)
SELECT movieId, title, genres, valid_from, valid_to, valid_to IS NULL AS is_current FROM v WHERE op = 'upsert'
