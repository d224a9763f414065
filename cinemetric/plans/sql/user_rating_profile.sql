SELECT userId, count(rating) AS rating_count, avg(rating) AS avg_rating, count(DISTINCT movieId) AS distinct_movies,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM user_ratings WHERE userId IS NOT NULL GROUP BY userId
