SELECT movie_id, genre_id FROM movie_genres
