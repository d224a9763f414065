, dm AS (SELECT decade, count(*) AS decade_movies FROM movies_keyed WHERE decade IS NOT NULL GROUP BY decade),
pc AS (
  SELECT m.decade, l.genre_name, count(DISTINCT m.movieId) AS movie_count
  FROM movies_keyed m JOIN named_links l USING (movieId) WHERE m.decade IS NOT NULL GROUP BY ALL
)
SELECT pc.decade, pc.genre_name, pc.movie_count, dm.decade_movies,
       CAST(100.0 AS DOUBLE) * pc.movie_count / dm.decade_movies AS share_pct
FROM pc JOIN dm USING (decade)
