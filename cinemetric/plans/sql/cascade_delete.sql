SELECT 'Movies' AS table_name, CAST(count(*) AS BIGINT) AS record_count FROM movies_keyed WHERE movieId <> 1
UNION ALL SELECT 'Ratings', CAST(count(*) AS BIGINT) FROM ratings WHERE movieId <> 1
UNION ALL SELECT 'Genres', CAST(count(*) AS BIGINT) FROM genres
UNION ALL SELECT 'Movie-Genre Relationships', CAST(count(*) AS BIGINT) FROM movie_genres WHERE movie_id <> 1
