SELECT Director, count(DISTINCT movieId) AS movie_count,
       string_agg(clean_title, ', ' ORDER BY movieId) AS movie_titles
FROM movies
WHERE Director IS NOT NULL AND Director <> '' AND Director <> 'N/A'
GROUP BY Director
ORDER BY movie_count DESC, Director
LIMIT 1
