, dated AS (SELECT *, CAST(changed_at AS DATE) AS day FROM catalog_changes),
winners AS (
  SELECT *, regexp_matches(title, '\([0-9]{4}\)\n?$') AS known FROM (
    SELECT *, row_number() OVER (PARTITION BY day, movieId ORDER BY changed_at DESC, CASE WHEN op = 'delete' THEN 0 ELSE 1 END,
                                 title ASC NULLS LAST, genres ASC NULLS LAST) AS rn
    FROM dated WHERE op IN ('upsert', 'delete')) s WHERE rn = 1
),
days AS (
  SELECT d.day, d.n, COALESCE(w.upserted, 0) AS upserted, COALESCE(w.known, 0) AS known, COALESCE(5 * w.known > 4 * w.upserted OR w.upserted = 0, true) AS passed
  FROM (SELECT day, count(*) AS n FROM dated GROUP BY day) d
  LEFT JOIN (SELECT day, count(*) FILTER (op = 'upsert') AS upserted, count(*) FILTER (op = 'upsert' AND known) AS known FROM winners GROUP BY day) w USING (day)
),
steps AS (
  SELECT w.day, CAST(w.op = 'upsert' AS INTEGER)
         - CAST(COALESCE(lag(w.op = 'upsert') OVER (PARTITION BY w.movieId ORDER BY w.day), w.movieId IN (SELECT movieId FROM movies_keyed)) AS INTEGER) AS step
  FROM winners w JOIN days d USING (day) WHERE d.passed
)
SELECT d.day, d.n AS change_rows, d.upserted AS upserted_movies, d.known AS year_known, d.passed,
       CAST((SELECT count(*) FROM movies_keyed) + COALESCE((SELECT sum(step) FROM steps s WHERE s.day <= d.day), 0) AS BIGINT) AS movie_count
FROM days d
