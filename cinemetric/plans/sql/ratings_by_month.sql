SELECT strftime(to_timestamp("timestamp"), '%Y-%m') AS month, count(*) AS row_count, count(rating) AS rating_count,
       avg(rating) AS avg_rating, count(DISTINCT userId) AS distinct_users
FROM ratings WHERE "timestamp" IS NOT NULL GROUP BY 1
