SELECT a.genre_name AS genre_a, b.genre_name AS genre_b, count(DISTINCT a.movieId) AS movie_count
FROM named_links a JOIN named_links b ON a.movieId = b.movieId AND a.genre_name < b.genre_name
GROUP BY a.genre_name, b.genre_name
