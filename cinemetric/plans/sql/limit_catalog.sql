SELECT movieId, title, genres FROM movie_catalog LIMIT 100
