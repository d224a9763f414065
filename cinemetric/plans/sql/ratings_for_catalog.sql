SELECT userId, movieId, rating, "timestamp" FROM ratings
