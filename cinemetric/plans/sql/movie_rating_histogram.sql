SELECT movieId, rating, count(*) AS row_count FROM ratings WHERE rating IS NOT NULL GROUP BY movieId, rating
