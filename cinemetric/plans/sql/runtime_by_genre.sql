, tm AS (
  SELECT movieId, TRY_CAST(regexp_extract(Runtime, '^([0-9]+) min$', 1) AS INTEGER) AS mins
  FROM movies WHERE regexp_matches(Runtime, '^[0-9]+ min$')
)
SELECT l.genre_name, count(*) AS movie_count, avg(tm.mins) AS avg_minutes, min(tm.mins) AS min_minutes, max(tm.mins) AS max_minutes
FROM tm JOIN named_links l USING (movieId) WHERE tm.mins IS NOT NULL
GROUP BY l.genre_name
