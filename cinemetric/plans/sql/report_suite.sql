, ext AS (
  SELECT count(*) AS n FROM movies
  WHERE imdbRating IS NOT NULL AND imdbRating <> 'N/A'
    AND COALESCE(TRY_CAST(NULLIF(regexp_extract(imdbRating, '^[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1), '') AS DOUBLE), 0.0) > 0
),
counts AS (
  SELECT 'top_rated_movie' AS report, least(1, (SELECT count(*) FROM totals WHERE rating_count >= 10)) AS n
  UNION ALL SELECT 'top_genres', least(5, (SELECT count(*) FROM (SELECT l.genre_name FROM totals t JOIN named_links l USING (movieId) GROUP BY 1 HAVING sum(t.rating_count) >= 100) g))
  UNION ALL SELECT 'top_director', least(1, (SELECT count(DISTINCT Director) FROM movies WHERE Director IS NOT NULL AND Director <> '' AND Director <> 'N/A'))
  UNION ALL SELECT 'ratings_by_year', (SELECT count(DISTINCT m.year) FROM totals t JOIN movies_keyed m USING (movieId) WHERE m.year IS NOT NULL)
  UNION ALL SELECT 'most_rated_movies', least(10, (SELECT count(*) FROM totals))
  UNION ALL SELECT 'genres_by_decade', least(20, (SELECT count(*) FROM (SELECT DISTINCT m.decade, l.genre_name FROM movies_keyed m JOIN named_links l USING (movieId) WHERE m.decade IS NOT NULL) d))
  UNION ALL SELECT 'top_external_scores', least(10, (SELECT n FROM ext))
  UNION ALL SELECT 'table_counts', 4
  UNION ALL SELECT 'enrichment_coverage', 1
)
SELECT report, 'ok' AS status, CAST(n AS BIGINT) AS row_count FROM counts
