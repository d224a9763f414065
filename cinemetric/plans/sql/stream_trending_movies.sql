, c AS (
  SELECT to_timestamp(("timestamp" // 604800) * 604800) AS window_start, movieId, count(*) AS rating_count
  FROM user_ratings
  WHERE "timestamp" IS NOT NULL AND rating IS NOT NULL AND movieId IN (SELECT movieId FROM movies_keyed)
  GROUP BY 1, 2
),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY rating_count DESC, movieId) AS INTEGER) AS rank FROM c)
SELECT window_start, rank, movieId, rating_count FROM r WHERE rank <= 10
