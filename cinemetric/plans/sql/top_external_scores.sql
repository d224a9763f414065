, s AS (
  SELECT *, CASE WHEN regexp_extract(imdbRating, '^[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1) = '' THEN 0.0
                 ELSE TRY_CAST(regexp_extract(imdbRating, '^[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1) AS DOUBLE) END AS score
  FROM movies WHERE imdbRating IS NOT NULL AND imdbRating <> 'N/A'
)
SELECT clean_title, year, Director, imdbRating, BoxOffice
FROM s WHERE score > 0
ORDER BY score DESC, movieId
LIMIT 10
