, s AS (
  SELECT l.genre_name, t.movieId, m.clean_title, CASE WHEN t.rating_count = 0 THEN NULL ELSE CAST(sign(t.q4) * ((abs(t.q4) * 100 + 2 * t.rating_count) // (4 * t.rating_count)) AS DOUBLE) / 100 END AS avg_rating, t.rating_count AS num_ratings
  FROM totals t JOIN movies_keyed m USING (movieId) JOIN named_links l USING (movieId)
  WHERE t.rating_count >= 10
),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY genre_name ORDER BY avg_rating DESC, num_ratings DESC, movieId) AS INTEGER) AS rank FROM s
)
SELECT genre_name, rank, movieId, clean_title, avg_rating, num_ratings FROM r WHERE rank <= 3
