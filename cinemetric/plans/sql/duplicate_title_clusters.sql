, mt AS (
  SELECT movieId, year,
         regexp_replace(regexp_replace(replace(replace(lower(lookup_title), 'ß', 'ss'), 'ς', 'σ'),
                        '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'),
                        '^ +| +$', '', 'g') AS m
  FROM movies_keyed WHERE lookup_title IS NOT NULL
),
yrs AS (SELECT m, year, min(movieId) AS mn, count(*) AS n FROM mt GROUP BY m, year),
g AS (
  SELECT *, CASE WHEN year IS NULL THEN 0 WHEN year - lag(year) OVER (PARTITION BY m ORDER BY year NULLS FIRST) <= 1 THEN 0 ELSE 1 END AS s FROM yrs
),
r AS (
  SELECT *, CASE WHEN year IS NULL THEN -1 ELSE sum(s) OVER (PARTITION BY m ORDER BY year NULLS FIRST ROWS UNBOUNDED PRECEDING) END AS run FROM g
),
c AS (SELECT m, run, min(mn) AS cluster_id, CAST(sum(n) AS BIGINT) AS cluster_size FROM r GROUP BY m, run HAVING sum(n) >= 2)
SELECT mt.movieId, c.cluster_id, c.cluster_size
FROM mt JOIN r ON mt.m = r.m AND mt.year IS NOT DISTINCT FROM r.year JOIN c ON c.m = r.m AND c.run = r.run
