-- The catalog after the change feed. It takes the place of the raw catalog, so that
-- the loaded tables below are those of a full load of the current titles and genres.
wins AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY changed_at DESC, CASE WHEN op = 'delete' THEN 0 ELSE 1 END,
                                 title ASC NULLS LAST, genres ASC NULLS LAST) AS rn
    FROM catalog_changes WHERE op IN ('upsert', 'delete')) s WHERE rn = 1
),
raw_once AS (
  SELECT DISTINCT movieId, title, genres FROM main.movie_catalog
),
movie_catalog AS (
  SELECT movieId, title, genres FROM raw_once
  WHERE movieId NOT IN (SELECT movieId FROM wins)
    AND movieId IN (SELECT movieId FROM raw_once GROUP BY movieId HAVING count(*) = 1)
  UNION ALL
  SELECT movieId, title, genres FROM wins WHERE op = 'upsert'
)
