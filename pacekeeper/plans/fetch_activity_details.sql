-- Listed ids (first 10 per page) left-joined to their newest detail response.
WITH ok AS (
  SELECT * FROM listing_pages
  WHERE status = 200 AND json_valid(body) AND json_type(try_cast(body AS JSON)) = 'ARRAY'
    AND NOT regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), '(,[ \t\n\r]*[\]}])|NaN|Infinity')
), newest AS (
  SELECT account_id, page, try_cast(body AS JSON) AS j FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, page ORDER BY fetched_at DESC, body DESC) AS rn FROM ok
  ) WHERE rn = 1
), e AS (
  SELECT account_id, page, j, unnest(range(least(json_array_length(j), 10)::BIGINT)) AS pos FROM newest
), ids AS (
  SELECT account_id, page, CAST(pos AS INTEGER) AS pos,
         CASE WHEN json_type(j, '$[' || pos || '].id') IN ('UBIGINT', 'BIGINT')
              THEN try_cast(json_extract_string(j, '$[' || pos || '].id') AS BIGINT) END AS activity_id
  FROM e
), latest AS (
  SELECT account_id, activity_id, status, body FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, activity_id
                                 ORDER BY fetched_at DESC, (status = 200) DESC, body DESC, status DESC) AS rn
    FROM activity_details
  ) WHERE rn = 1
)
SELECT i.account_id, i.page, i.pos, i.activity_id, l.status, l.body
FROM ids i LEFT JOIN latest l ON l.account_id = i.account_id AND l.activity_id = i.activity_id
WHERE i.activity_id IS NOT NULL
