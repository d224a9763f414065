, mk AS (SELECT count(*) AS n FROM (SELECT movieId FROM (SELECT DISTINCT movieId, title, genres FROM movie_catalog) d GROUP BY movieId HAVING count(*) > 1) x),
nn AS (SELECT count(*) AS n FROM user_ratings WHERE userId IS NULL OR movieId IS NULL OR rating IS NULL OR "timestamp" IS NULL),
rg AS (SELECT count(*) AS n FROM user_ratings WHERE rating IS NOT NULL AND (isnan(rating) OR rating < 0 OR rating > 5)),
fk AS (SELECT count(*) AS n FROM user_ratings WHERE movieId IS NOT NULL AND movieId NOT IN (SELECT movieId FROM movie_catalog))
SELECT 'movie_key' AS rule, (SELECT n FROM mk) AS load_violations, (SELECT n FROM mk) AS strict_violations
UNION ALL SELECT 'rating_not_null', CAST(NULL AS BIGINT), (SELECT n FROM nn)
UNION ALL SELECT 'rating_range', CAST(NULL AS BIGINT), (SELECT n FROM rg)
UNION ALL SELECT 'rating_foreign_key', CAST(NULL AS BIGINT), (SELECT n FROM fk)
