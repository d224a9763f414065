SELECT userId, movieId, rating, "timestamp", received_at FROM user_ratings
WHERE movieId IN (SELECT movieId FROM movies_keyed)
