, p AS (
  SELECT movieId, title,
         CAST(NULLIF(regexp_extract(title, '\(([0-9]{4})\)\n?$', 1), '') AS INTEGER) AS year,
         regexp_replace(
           regexp_replace(title, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*\([0-9]{4}\)(\n?)$', '\1'),
           '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
           '', 'g') AS clean_title
  FROM movie_catalog
)
SELECT movieId, title, year, year - year % 10 AS decade, clean_title FROM p
