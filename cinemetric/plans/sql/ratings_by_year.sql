, y AS (
  SELECT m.year AS release_year, count(*) AS num_movies, CAST(sum(t.rating_count) AS BIGINT) AS rating_count,
         CAST(sum(t.q4) AS BIGINT) AS q4
  FROM totals t JOIN movies_keyed m USING (movieId) WHERE m.year IS NOT NULL GROUP BY m.year
)
SELECT release_year,
       CASE WHEN rating_count = 0 THEN NULL ELSE CAST(sign(q4) * ((abs(q4) * 100 + 2 * rating_count) // (4 * rating_count)) AS DOUBLE) / 100 END AS avg_rating,
       num_movies, rating_count AS total_ratings
FROM y ORDER BY release_year DESC
