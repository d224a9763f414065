SELECT m.clean_title AS movie_title, m.year, CASE WHEN rating_count = 0 THEN NULL ELSE CAST(sign(q4) * ((abs(q4) * 100 + 2 * rating_count) // (4 * rating_count)) AS DOUBLE) / 100 END AS avg_rating, t.rating_count AS num_ratings
FROM totals t JOIN movies_keyed m USING (movieId)
WHERE t.rating_count >= 10
ORDER BY avg_rating DESC, num_ratings DESC, movieId
LIMIT 1
