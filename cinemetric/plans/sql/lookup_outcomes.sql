, o AS (
  SELECT CASE WHEN r.status IS NULL THEN 'no_reply'
              WHEN r.status <> 200 THEN 'http_error'
              WHEN h.hit THEN 'hit'
              WHEN r.body IS NULL OR NOT json_valid(r.body) THEN 'bad_body'
              WHEN json_type(r.body) <> 'OBJECT' THEN 'bad_body'
              ELSE 'not_found' END AS outcome
  FROM responses r JOIN resp_hit h ON r.t = h.t AND r.y IS NOT DISTINCT FROM h.y
),
names AS (SELECT * FROM (VALUES ('hit'), ('not_found'), ('bad_body'), ('http_error'), ('no_reply')) v(outcome))
SELECT n.outcome, CAST(count(o.outcome) AS BIGINT) AS key_count FROM names n LEFT JOIN o USING (outcome) GROUP BY n.outcome
