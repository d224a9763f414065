, h AS (
  SELECT t, y, fetched_at, body,
         COALESCE(CASE WHEN status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
                       THEN json_type(body, '$.Response') = 'VARCHAR' AND json_extract_string(body, '$.Response') = 'True'
                  END, false) AS hit
  FROM lookup_replies
)
SELECT t, y, fetched_at, hit,
  CASE WHEN hit THEN CASE json_type(body, '$.Director') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(body, '$.Director') ELSE COALESCE(CAST(json_extract(body, '$.Director') AS VARCHAR), 'N/A') END ELSE 'N/A' END AS Director,
  CASE WHEN hit THEN CASE json_type(body, '$.Plot') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(body, '$.Plot') ELSE COALESCE(CAST(json_extract(body, '$.Plot') AS VARCHAR), 'N/A') END ELSE 'N/A' END AS Plot,
  CASE WHEN hit THEN CASE json_type(body, '$.BoxOffice') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(body, '$.BoxOffice') ELSE COALESCE(CAST(json_extract(body, '$.BoxOffice') AS VARCHAR), 'N/A') END ELSE 'N/A' END AS BoxOffice,
  CASE WHEN hit THEN CASE json_type(body, '$.Runtime') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(body, '$.Runtime') ELSE COALESCE(CAST(json_extract(body, '$.Runtime') AS VARCHAR), 'N/A') END ELSE 'N/A' END AS Runtime,
  CASE WHEN hit THEN CASE json_type(body, '$.Country') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(body, '$.Country') ELSE COALESCE(CAST(json_extract(body, '$.Country') AS VARCHAR), 'N/A') END ELSE 'N/A' END AS Country,
  CASE WHEN hit THEN CASE json_type(body, '$.imdbRating') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(body, '$.imdbRating') ELSE COALESCE(CAST(json_extract(body, '$.imdbRating') AS VARCHAR), 'N/A') END ELSE 'N/A' END AS imdbRating
FROM h
