, ch AS (
  SELECT DISTINCT * FROM catalog_changes
  WHERE op IN ('upsert', 'delete') AND changed_at <= TIMESTAMPTZ '2026-10-01 00:00:00+00'
),
w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY changed_at DESC, CASE WHEN op = 'delete' THEN 0 ELSE 1 END,
                                 title ASC NULLS LAST, genres ASC NULLS LAST) AS rn
    FROM ch) s WHERE rn = 1
)
SELECT movieId, title, genres FROM movies_keyed WHERE movieId NOT IN (SELECT movieId FROM w)
UNION ALL
SELECT movieId, COALESCE(title, 'Unknown'), COALESCE(genres, '') FROM w WHERE op = 'upsert'
