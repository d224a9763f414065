, v AS (
  SELECT movieId, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS versions
  FROM (SELECT movieId, title, genres, count(*) AS n FROM movie_catalog GROUP BY ALL) d
  GROUP BY movieId
)
SELECT movieId, row_count, versions FROM v WHERE row_count > 1
