, due AS (
  SELECT k.t, k.y FROM lk_keys k LEFT JOIN lk_latest l ON k.t = l.t AND k.y IS NOT DISTINCT FROM l.y
  WHERE l.t IS NULL OR l.status IS NULL OR l.status IN (401, 429) OR l.status >= 500
),
rated AS (
  SELECT lookup_title AS t, lookup_year AS y, count(*) AS n
  FROM movies_keyed JOIN ratings USING (movieId) WHERE lookup_title IS NOT NULL GROUP BY ALL
),
placed AS (
  SELECT d.t, d.y, COALESCE(r.n, 0) AS rating_rows,
         row_number() OVER (ORDER BY COALESCE(r.n, 0) DESC, d.t, d.y NULLS FIRST) AS position
  FROM due d LEFT JOIN rated r ON d.t = r.t AND d.y IS NOT DISTINCT FROM r.y
)
SELECT t, y, rating_rows, position, (position - 1) // 1000 + 1 AS day FROM placed
