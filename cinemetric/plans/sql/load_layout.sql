SELECT 'movies' AS table_name, CAST(count(*) AS BIGINT) AS record_count FROM movies_keyed
UNION ALL SELECT 'ratings', CAST(count(*) AS BIGINT) FROM ratings
UNION ALL SELECT 'genres', CAST(count(*) AS BIGINT) FROM genres
UNION ALL SELECT 'movie_genres', CAST(count(*) AS BIGINT) FROM movie_genres
