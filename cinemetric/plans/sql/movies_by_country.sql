, parts AS (
  SELECT DISTINCT movieId,
         regexp_replace(unnest(string_split(Country, ',')), '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS country
  FROM movies WHERE Country IS NOT NULL
)
SELECT country, count(*) AS movie_count FROM parts WHERE country <> '' AND country <> 'N/A' GROUP BY country
