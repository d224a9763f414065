SELECT userId, movieId, rating, "timestamp", min(received_at) AS received_at
FROM user_ratings GROUP BY userId, movieId, rating, "timestamp"
