, l AS (
  SELECT movieId,
         list_filter(
           list_transform(string_split(COALESCE(genres, ''), '|'),
             lambda x: regexp_replace(x, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')),
           lambda x: x <> '' AND x <> '(no genres listed)') AS toks
  FROM movie_catalog
)
SELECT movieId, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS position, unnest(toks) AS genre_name FROM l
