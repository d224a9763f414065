SELECT g.genre_name, count(l.movieId) AS num_movies, count(t.movieId) AS rated_movies,
       CAST(COALESCE(sum(t.rating_count), 0) AS BIGINT) AS total_ratings,
       sum(t.rating_sum) / NULLIF(sum(t.rating_count), 0) AS avg_rating
FROM genres g LEFT JOIN named_links l USING (genre_name) LEFT JOIN totals t USING (movieId)
GROUP BY g.genre_name
