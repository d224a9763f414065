, l AS (
  SELECT t, y, status, body, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY t, y ORDER BY fetched_at DESC, CASE WHEN status = 200 THEN 0 ELSE 1 END, body ASC NULLS LAST) AS rn
    FROM lookup_replies) s WHERE rn = 1
)
SELECT t, y, status, body, fetched_at,
       COALESCE(CASE WHEN status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
                     THEN json_type(body, '$.Response') = 'VARCHAR' AND json_extract_string(body, '$.Response') = 'True'
                END, false) AS hit
FROM l
