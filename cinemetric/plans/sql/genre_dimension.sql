SELECT genre_id, genre_name FROM genres
