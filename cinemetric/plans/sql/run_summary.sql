SELECT (SELECT count(*) FROM movie_catalog) AS movies_read,
       (SELECT count(*) FROM user_ratings) AS ratings_read,
       (SELECT count(*) FROM movies_keyed) AS movies_loaded,
       (SELECT count(DISTINCT movieId) FROM cat_rows) - (SELECT count(*) FROM cat_ok) AS movies_quarantined,
       (SELECT count(*) FROM ratings) AS ratings_loaded,
       (SELECT count(*) FROM genres) AS genres_loaded,
       (SELECT count(*) FROM movie_genres) AS links_loaded,
       (SELECT count(*) FROM lk_keys) AS lookup_calls
