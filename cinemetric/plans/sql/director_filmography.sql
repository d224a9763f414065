, d AS (
  SELECT m.Director, count(*) AS movie_count, count(t.movieId) AS rated_movies,
         CAST(COALESCE(sum(t.rating_count), 0) AS BIGINT) AS rating_count, CAST(sum(t.q4) AS BIGINT) AS q4,
         min(m.year) AS first_year, max(m.year) AS last_year
  FROM movies m LEFT JOIN totals t USING (movieId)
  WHERE m.Director IS NOT NULL AND m.Director <> '' AND m.Director <> 'N/A'
  GROUP BY m.Director
)
SELECT Director, movie_count, rated_movies, rating_count AS total_ratings,
       CASE WHEN rating_count = 0 THEN NULL ELSE CAST(sign(q4) * ((abs(q4) * 100 + 2 * rating_count) // (4 * rating_count)) AS DOUBLE) / 100 END AS avg_rating,
       first_year, last_year
FROM d
