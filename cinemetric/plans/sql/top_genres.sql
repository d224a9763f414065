, g AS (
  SELECT l.genre_name, count(*) AS num_movies, CAST(sum(t.rating_count) AS BIGINT) AS rating_count,
         CAST(sum(t.q4) AS BIGINT) AS q4
  FROM totals t JOIN named_links l USING (movieId) GROUP BY l.genre_name
)
SELECT genre_name,
       CASE WHEN rating_count = 0 THEN NULL ELSE CAST(sign(q4) * ((abs(q4) * 100 + 2 * rating_count) // (4 * rating_count)) AS DOUBLE) / 100 END AS avg_rating,
       num_movies, rating_count AS total_ratings
FROM g WHERE rating_count >= 100
ORDER BY avg_rating DESC, genre_name
LIMIT 5
