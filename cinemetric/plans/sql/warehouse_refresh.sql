SELECT m.*, COALESCE(l.n, 0) AS genre_links, COALESCE(t.row_count, 0) AS rating_rows
FROM movies m
LEFT JOIN (SELECT movie_id, count(*) AS n FROM movie_genres GROUP BY movie_id) l ON l.movie_id = m.movieId
LEFT JOIN totals t ON t.movieId = m.movieId
