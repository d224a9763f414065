, s AS (SELECT count(*) AS movie_count, count(year) AS year_known FROM movies_keyed)
SELECT movie_count, year_known,
       CASE WHEN movie_count = 0 THEN NULL ELSE CAST(year_known AS DOUBLE) / movie_count END AS year_known_share,
       COALESCE(movie_count > 0 AND CAST(year_known AS DOUBLE) / NULLIF(movie_count, 0) > 0.8, false) AS passed
FROM s
