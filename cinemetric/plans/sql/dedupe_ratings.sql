SELECT userId, movieId, rating, "timestamp", count(*) AS copies, min(received_at) AS first_received_at
FROM user_ratings GROUP BY userId, movieId, rating, "timestamp"
