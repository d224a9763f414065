SELECT userId, movieId, rating, "timestamp",
       CASE WHEN userId IS NULL OR movieId IS NULL OR rating IS NULL OR "timestamp" IS NULL THEN 'null_field'
            WHEN isnan(rating) OR rating < 0 OR rating > 5 THEN 'out_of_range'
            WHEN movieId NOT IN (SELECT movieId FROM movies_keyed) THEN 'unknown_movie' END AS reason
FROM user_ratings
