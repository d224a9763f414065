, r AS (
  SELECT userId, movieId, rating, "timestamp",
         row_number() OVER (PARTITION BY userId, movieId ORDER BY "timestamp" DESC NULLS LAST, received_at DESC, rating DESC NULLS LAST) AS rn
  FROM user_ratings WHERE userId IS NOT NULL AND movieId IS NOT NULL
)
SELECT userId, movieId, rating, "timestamp" FROM r WHERE rn = 1
