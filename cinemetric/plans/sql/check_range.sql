SELECT rating, count(*) AS row_count FROM user_ratings
WHERE rating IS NOT NULL AND (isnan(rating) OR rating < 0 OR rating > 5)
GROUP BY rating
