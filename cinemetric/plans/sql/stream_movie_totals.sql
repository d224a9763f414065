SELECT movieId, row_count, rating_count, rating_sum FROM totals
