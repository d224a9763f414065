, ch AS (SELECT DISTINCT * FROM catalog_changes WHERE op IN ('upsert', 'delete')),
w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY changed_at DESC, CASE WHEN op = 'delete' THEN 0 ELSE 1 END,
                                 title ASC NULLS LAST, genres ASC NULLS LAST) AS rn
    FROM ch) s WHERE rn = 1
),
up AS (
  SELECT movieId, title AS raw_title, genres AS raw_genres,
         CAST(NULLIF(regexp_extract(title, '\(([0-9]{4})\)\n?$', 1), '') AS INTEGER) AS year,
         regexp_replace(
           regexp_replace(title, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*\([0-9]{4}\)(\n?)$', '\1'),
           '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
           '', 'g') AS ct
  FROM w WHERE op = 'upsert'
)
, li AS (
SELECT movieId, title, clean_title, year, decade, genres FROM movies_keyed WHERE movieId NOT IN (SELECT movieId FROM w)
UNION ALL
SELECT movieId, COALESCE(raw_title, 'Unknown'), COALESCE(ct, 'Unknown'), year, year - year % 10, COALESCE(raw_genres, '') FROM up
),
li_tokens AS (
  SELECT DISTINCT unnest(list_filter(
           list_transform(string_split(genres, '|'),
             lambda x: regexp_replace(x, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')),
           lambda x: x <> '' AND x <> '(no genres listed)')) AS genre_name
  FROM li
),
added AS (
  SELECT genre_name FROM li_tokens WHERE genre_name NOT IN (SELECT genre_name FROM genres)
)
SELECT genre_id, genre_name FROM genres
UNION ALL
SELECT CAST((SELECT max(genre_id) FROM genres) + row_number() OVER (ORDER BY genre_name) AS INTEGER), genre_name FROM added
