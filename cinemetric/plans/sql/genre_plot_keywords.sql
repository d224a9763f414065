, plots AS (SELECT movieId, Plot FROM movies WHERE Plot NOT IN ('', 'N/A')),
words AS (SELECT DISTINCT movieId, unnest(regexp_extract_all(lower(Plot), '\p{L}+')) AS word FROM plots),
everywhere AS (SELECT word, count(*) AS n FROM words GROUP BY word),
sizes AS (SELECT genre_name, count(*) AS n FROM plots JOIN named_links USING (movieId) GROUP BY genre_name),
counts AS (
  SELECT genre_name, word, count(*) AS movie_count FROM words JOIN named_links USING (movieId)
  GROUP BY ALL HAVING count(*) >= 5
),
lifts AS (
  SELECT c.genre_name, c.word, c.movie_count,
         (20000 * c.movie_count * (SELECT count(*) FROM plots) + s.n * e.n) // (2 * s.n * e.n) / 10000 AS lift
  FROM counts c JOIN everywhere e USING (word) JOIN sizes s USING (genre_name)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY genre_name ORDER BY lift DESC, movie_count DESC, word) AS rank FROM lifts
)
SELECT genre_name, CAST(rank AS INTEGER) AS rank, word, movie_count, lift FROM ranked WHERE rank <= 10
