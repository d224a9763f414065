, c AS (
  SELECT CASE WHEN "timestamp" IS NULL THEN 'missing' WHEN "timestamp" < 788918400 THEN 'too_early'
              WHEN "timestamp" > epoch(received_at) THEN 'after_arrival' ELSE 'valid' END AS category
  FROM user_ratings
),
names AS (SELECT * FROM (VALUES ('missing'), ('too_early'), ('after_arrival'), ('valid')) v(category))
SELECT n.category, CAST(count(c.category) AS BIGINT) AS row_count FROM names n LEFT JOIN c USING (category) GROUP BY n.category
