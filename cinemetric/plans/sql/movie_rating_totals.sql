SELECT movieId, row_count, rating_count, rating_sum, rating_sum / NULLIF(rating_count, 0) AS avg_rating FROM totals
