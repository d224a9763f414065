SELECT r.userId, l.genre_name, count(*) AS rating_count, avg(r.rating) AS avg_rating
FROM ratings r JOIN named_links l USING (movieId)
WHERE r.userId IS NOT NULL AND r.rating IS NOT NULL
GROUP BY ALL
