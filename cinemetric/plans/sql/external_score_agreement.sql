, users AS (SELECT movieId, avg(rating) AS u FROM ratings WHERE rating BETWEEN 0 AND 5 GROUP BY movieId),
scores AS (
  SELECT movieId, TRY_CAST(NULLIF(regexp_extract(imdbRating, '^[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1), '') AS DOUBLE) AS e
  FROM movies
)
SELECT genre_name, count(*) AS movie_count, avg(u) AS mean_user_score, avg(e) AS mean_external_score,
       CASE WHEN count(DISTINCT u) > 1 AND count(DISTINCT e) > 1 THEN round(corr(u, e), 4) END AS correlation
FROM users JOIN scores USING (movieId) JOIN named_links USING (movieId)
WHERE e > 0 AND e <= 10
GROUP BY genre_name
