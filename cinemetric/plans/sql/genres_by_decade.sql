SELECT m.decade, l.genre_name, count(DISTINCT m.movieId) AS movie_count
FROM movies_keyed m JOIN named_links l USING (movieId)
WHERE m.decade IS NOT NULL
GROUP BY m.decade, l.genre_name
ORDER BY m.decade DESC, movie_count DESC, l.genre_name
LIMIT 20
