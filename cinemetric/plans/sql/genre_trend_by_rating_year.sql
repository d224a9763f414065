SELECT l.genre_name, CAST(year(to_timestamp(r."timestamp")) AS INTEGER) AS rating_year,
       count(*) AS row_count, count(r.rating) AS rating_count, avg(r.rating) AS avg_rating,
       count(DISTINCT r.userId) AS distinct_users
FROM ratings r JOIN named_links l USING (movieId)
WHERE r."timestamp" IS NOT NULL
GROUP BY ALL
