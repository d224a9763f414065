, c AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE Director IS NOT NULL AND Director <> 'N/A') AS d,
         count(*) FILTER (WHERE Plot IS NOT NULL AND Plot <> 'N/A') AS p,
         count(*) FILTER (WHERE BoxOffice IS NOT NULL AND BoxOffice <> 'N/A') AS b
  FROM movies
)
SELECT CASE WHEN n = 0 THEN NULL ELSE CAST((20000 * d + n) // (2 * n) AS DOUBLE) / 100 END AS director_success_rate,
       CASE WHEN n = 0 THEN NULL ELSE CAST((20000 * p + n) // (2 * n) AS DOUBLE) / 100 END AS plot_success_rate,
       CASE WHEN n = 0 THEN NULL ELSE CAST((20000 * b + n) // (2 * n) AS DOUBLE) / 100 END AS boxoffice_success_rate
FROM c
