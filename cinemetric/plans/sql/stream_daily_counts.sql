SELECT to_timestamp(("timestamp" // 86400) * 86400) AS day_start, count(*) AS row_count, count(rating) AS rating_count,
       avg(rating) AS avg_rating
FROM user_ratings WHERE "timestamp" IS NOT NULL GROUP BY 1
