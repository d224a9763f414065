SELECT movieId, count(*) AS row_count FROM user_ratings
WHERE movieId IS NOT NULL AND movieId NOT IN (SELECT movieId FROM movie_catalog)
GROUP BY movieId
