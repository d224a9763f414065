, act AS (
  SELECT DISTINCT userId, (year(to_timestamp("timestamp")) - 1970) * 12 + month(to_timestamp("timestamp")) - 1 AS m
  FROM user_ratings WHERE userId IS NOT NULL AND "timestamp" IS NOT NULL
),
first_m AS (SELECT userId, min(m) AS c FROM act GROUP BY userId)
SELECT printf('%04d-%02d', 1970 + f.c // 12, f.c % 12 + 1) AS cohort_month, CAST(a.m - f.c AS INTEGER) AS months_since,
       count(*) AS active_users
FROM act a JOIN first_m f USING (userId) GROUP BY ALL
