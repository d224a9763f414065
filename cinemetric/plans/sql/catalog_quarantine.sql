, v AS (
  SELECT movieId, count(*) AS versions FROM (SELECT DISTINCT movieId, title, genres FROM movie_catalog) d
  GROUP BY movieId HAVING count(*) > 1
)
SELECT c.movieId, c.title, c.genres, v.versions FROM movie_catalog c JOIN v USING (movieId)
