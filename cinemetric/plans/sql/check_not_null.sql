SELECT 'movie_catalog' AS table_name, c AS column_name, n AS null_count FROM (
  SELECT count(*) - count(movieId) AS movieId, count(*) - count(title) AS title, count(*) - count(genres) AS genres FROM movie_catalog
) UNPIVOT (n FOR c IN (movieId, title, genres))
UNION ALL
SELECT 'user_ratings', c, n FROM (
  SELECT count(*) - count(userId) AS userId, count(*) - count(movieId) AS movieId, count(*) - count(rating) AS rating,
         count(*) - count("timestamp") AS "timestamp", count(*) - count(received_at) AS received_at FROM user_ratings
) UNPIVOT (n FOR c IN (userId, movieId, rating, "timestamp", received_at))
UNION ALL
SELECT 'lookup_replies', c, n FROM (
  SELECT count(*) - count(t) AS t, count(*) - count(y) AS y, count(*) - count(status) AS status,
         count(*) - count(body) AS body, count(*) - count(fetched_at) AS fetched_at FROM lookup_replies
) UNPIVOT (n FOR c IN (t, y, status, body, fetched_at))
UNION ALL
SELECT 'catalog_changes', c, n FROM (
  SELECT count(*) - count(movieId) AS movieId, count(*) - count(title) AS title, count(*) - count(genres) AS genres,
         count(*) - count(op) AS op, count(*) - count(changed_at) AS changed_at FROM catalog_changes
) UNPIVOT (n FOR c IN (movieId, title, genres, op, changed_at))
