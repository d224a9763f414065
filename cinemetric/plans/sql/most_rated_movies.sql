SELECT m.clean_title, m.year, t.rating_count AS num_ratings, CASE WHEN rating_count = 0 THEN NULL ELSE CAST(sign(q4) * ((abs(q4) * 100 + 2 * rating_count) // (4 * rating_count)) AS DOUBLE) / 100 END AS avg_rating
FROM totals t JOIN movies_keyed m USING (movieId)
ORDER BY num_ratings DESC, movieId
LIMIT 10
