, s AS (
  SELECT t.movieId, m.decade, CASE WHEN t.rating_count = 0 THEN NULL ELSE CAST(sign(t.q4) * ((abs(t.q4) * 100 + 2 * t.rating_count) // (4 * t.rating_count)) AS DOUBLE) / 100 END AS avg_rating, t.rating_count AS num_ratings
  FROM totals t JOIN movies_keyed m USING (movieId)
  WHERE t.rating_count >= 10 AND m.decade IS NOT NULL
)
SELECT movieId, decade, avg_rating, num_ratings,
       CAST(rank() OVER (PARTITION BY decade ORDER BY avg_rating DESC) AS INTEGER) AS rank
FROM s
