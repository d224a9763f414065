, t AS (
  SELECT userId, "timestamp" AS ts, count(*) AS n FROM user_ratings
  WHERE userId IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL
),
g AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY userId ORDER BY ts) <= 1800 THEN 0 ELSE 1 END AS s FROM t
),
k AS (SELECT *, sum(s) OVER (PARTITION BY userId ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT userId, min(ts) AS session_start, max(ts) AS session_end, CAST(sum(n) AS BIGINT) AS row_count FROM k GROUP BY userId, sid
