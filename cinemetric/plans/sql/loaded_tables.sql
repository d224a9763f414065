-- Loaded tables of the catalog load, derived from the raw input views.
-- WS below is the Unicode White_Space set:
-- [\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]
cat_rows AS (
  SELECT DISTINCT movieId, title, genres FROM movie_catalog
),
cat_ok AS (
  SELECT movieId FROM cat_rows GROUP BY movieId HAVING count(*) = 1
),
cat_parsed AS (
  SELECT r.movieId, r.title AS raw_title, r.genres AS raw_genres,
         CAST(NULLIF(regexp_extract(r.title, '\(([0-9]{4})\)\n?$', 1), '') AS INTEGER) AS year,
         regexp_replace(
           regexp_replace(r.title, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*\([0-9]{4}\)(\n?)$', '\1'),
           '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
           '', 'g') AS ct
  FROM cat_rows r JOIN cat_ok USING (movieId)
),
movies_keyed AS (
  SELECT movieId,
         COALESCE(raw_title, 'Unknown') AS title,
         COALESCE(ct, 'Unknown') AS clean_title,
         year,
         year - year % 10 AS decade,
         COALESCE(raw_genres, '') AS genres,
         ct AS lookup_title,
         NULLIF(year, 0) AS lookup_year
  FROM cat_parsed
),
lk_keys AS (
  SELECT DISTINCT lookup_title AS t, lookup_year AS y FROM movies_keyed WHERE lookup_title IS NOT NULL
),
lk_latest AS (
  SELECT t, y, status, body FROM (
    SELECT t, y, status, body,
           row_number() OVER (PARTITION BY t, y
                              ORDER BY fetched_at DESC, CASE WHEN status = 200 THEN 0 ELSE 1 END, body ASC NULLS LAST) AS rn
    FROM lookup_replies) s
  WHERE rn = 1
),
responses AS (
  SELECT k.t, k.y, l.status, l.body
  FROM lk_keys k LEFT JOIN lk_latest l ON k.t = l.t AND k.y IS NOT DISTINCT FROM l.y
),
resp_hit AS (
  SELECT t, y, status, body,
         COALESCE(CASE WHEN status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
                       THEN json_type(body, '$.Response') = 'VARCHAR' AND json_extract_string(body, '$.Response') = 'True'
                  END, false) AS hit
  FROM responses
),
resp_fields AS (
  SELECT t, y,
    CASE WHEN hit THEN CASE json_type(body, '$.Director') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(body, '$.Director') ELSE COALESCE(CAST(json_extract(body, '$.Director') AS VARCHAR), 'N/A') END ELSE 'N/A' END AS Director,
    CASE WHEN hit THEN CASE json_type(body, '$.Plot') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(body, '$.Plot') ELSE COALESCE(CAST(json_extract(body, '$.Plot') AS VARCHAR), 'N/A') END ELSE 'N/A' END AS Plot,
    CASE WHEN hit THEN CASE json_type(body, '$.BoxOffice') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(body, '$.BoxOffice') ELSE COALESCE(CAST(json_extract(body, '$.BoxOffice') AS VARCHAR), 'N/A') END ELSE 'N/A' END AS BoxOffice,
    CASE WHEN hit THEN CASE json_type(body, '$.Runtime') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(body, '$.Runtime') ELSE COALESCE(CAST(json_extract(body, '$.Runtime') AS VARCHAR), 'N/A') END ELSE 'N/A' END AS Runtime,
    CASE WHEN hit THEN CASE json_type(body, '$.Country') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(body, '$.Country') ELSE COALESCE(CAST(json_extract(body, '$.Country') AS VARCHAR), 'N/A') END ELSE 'N/A' END AS Country,
    CASE WHEN hit THEN CASE json_type(body, '$.imdbRating') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(body, '$.imdbRating') ELSE COALESCE(CAST(json_extract(body, '$.imdbRating') AS VARCHAR), 'N/A') END ELSE 'N/A' END AS imdbRating
  FROM resp_hit
),
movies AS (
  SELECT m.movieId, m.title, m.clean_title, m.year, m.decade, m.genres,
         CASE WHEN d.t IS NULL THEN 'N/A' ELSE d.Director END AS Director,
         CASE WHEN d.t IS NULL THEN 'N/A' ELSE d.Plot END AS Plot,
         CASE WHEN d.t IS NULL THEN 'N/A' ELSE d.BoxOffice END AS BoxOffice,
         CASE WHEN (CASE WHEN d.t IS NULL THEN 'N/A' ELSE d.BoxOffice END) LIKE '$%'
              THEN TRY_CAST(NULLIF(regexp_extract(replace(replace(d.BoxOffice, '$', ''), ',', ''),
                   '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([+-]?[0-9]+)[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$', 1), '') AS BIGINT)
         END AS BoxOfficeParsed,
         CASE WHEN d.t IS NULL THEN 'N/A' ELSE d.Runtime END AS Runtime,
         CASE WHEN d.t IS NULL THEN 'N/A' ELSE d.Country END AS Country,
         CASE WHEN d.t IS NULL THEN 'N/A' ELSE d.imdbRating END AS imdbRating
  FROM movies_keyed m
  LEFT JOIN resp_fields d ON m.lookup_title = d.t AND m.lookup_year IS NOT DISTINCT FROM d.y
),
tok_lists AS (
  SELECT movieId,
         list_filter(
           list_transform(string_split(genres, '|'),
             lambda x: regexp_replace(x, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')),
           lambda x: x <> '' AND x <> '(no genres listed)') AS toks
  FROM movies_keyed
),
named_links AS (
  SELECT DISTINCT movieId, genre_name FROM (SELECT movieId, unnest(toks) AS genre_name FROM tok_lists) u
),
genres AS (
  SELECT CAST(row_number() OVER (ORDER BY genre_name) AS INTEGER) AS genre_id, genre_name
  FROM (SELECT DISTINCT genre_name FROM named_links) n
),
movie_genres AS (
  SELECT l.movieId AS movie_id, g.genre_id FROM named_links l JOIN genres g USING (genre_name)
),
ratings AS (
  SELECT userId, movieId, rating, "timestamp" FROM user_ratings
  WHERE movieId IN (SELECT movieId FROM movies_keyed)
),
totals AS (
  SELECT movieId, count(*) AS row_count, count(rating) AS rating_count, sum(rating) AS rating_sum,
         CAST(sum(rating * 4) AS BIGINT) AS q4
  FROM ratings GROUP BY movieId
)
