-- Ids at positions 0..9 of the newest usable listing response per (account, page).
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
)
SELECT account_id, page, CAST(pos AS INTEGER) AS pos,
       CASE WHEN json_type(j, '$[' || pos || '].id') IN ('UBIGINT', 'BIGINT')
            THEN try_cast(json_extract_string(j, '$[' || pos || '].id') AS BIGINT) END AS activity_id
FROM e
