, s AS (
  SELECT m.year AS release_year, t.movieId, m.clean_title, CASE WHEN t.rating_count = 0 THEN NULL ELSE CAST(sign(t.q4) * ((abs(t.q4) * 100 + 2 * t.rating_count) // (4 * t.rating_count)) AS DOUBLE) / 100 END AS avg_rating, t.rating_count AS num_ratings
  FROM totals t JOIN movies_keyed m USING (movieId)
  WHERE t.rating_count >= 10 AND m.year IS NOT NULL
),
r AS (SELECT *, row_number() OVER (PARTITION BY release_year ORDER BY avg_rating DESC, num_ratings DESC, movieId) AS rn FROM s)
SELECT release_year, movieId, clean_title, avg_rating, num_ratings FROM r WHERE rn = 1
