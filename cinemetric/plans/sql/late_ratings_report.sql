SELECT strftime(received_at, '%Y-%m') AS month, count(*) AS row_count,
       count(*) FILTER (WHERE epoch(received_at) - "timestamp" > 86400) AS late_count,
       count(*) FILTER (WHERE epoch(received_at) < "timestamp") AS early_count,
       count(*) FILTER (WHERE "timestamp" IS NULL) AS missing_time_count
FROM user_ratings GROUP BY 1
