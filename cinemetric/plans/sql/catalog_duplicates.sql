SELECT clean_title, year, list_sort(list(movieId)) AS movie_ids, count(*) AS movie_count
FROM movies_keyed WHERE lookup_title IS NOT NULL
GROUP BY clean_title, year HAVING count(*) >= 2
