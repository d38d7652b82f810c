-- Listed pairs (every position) without a usable detail, with newest status and attempts.
WITH ok AS (
  SELECT * FROM listing_pages
  WHERE status = 200 AND json_valid(body) AND json_type(try_cast(body AS JSON)) = 'ARRAY'
    AND NOT regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), '(,[ \t\n\r]*[\]}])|NaN|Infinity')
), newest AS (
  SELECT account_id, page, try_cast(body AS JSON) AS j FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, page ORDER BY fetched_at DESC, body DESC) AS rn FROM ok
  ) WHERE rn = 1
), e AS (
  SELECT account_id, j, unnest(range(json_array_length(j)::BIGINT)) AS pos FROM newest
), listed AS (
  SELECT DISTINCT account_id,
         CASE WHEN json_type(j, '$[' || pos || '].id') IN ('UBIGINT', 'BIGINT')
              THEN try_cast(json_extract_string(j, '$[' || pos || '].id') AS BIGINT) END AS activity_id
  FROM e
), d AS (
  SELECT *, COALESCE(status = 200 AND json_valid(body) AND json_type(try_cast(body AS JSON)) = 'OBJECT'
    AND NOT regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), '(,[ \t\n\r]*[\]}])|NaN|Infinity'),
    false) AS usable
  FROM activity_details
), stats AS (
  SELECT account_id, activity_id, arg_max(status, (fetched_at, status)) AS last_status,
         count(*) AS attempts, bool_or(usable) AS has_usable
  FROM d GROUP BY account_id, activity_id
)
SELECT l.account_id, l.activity_id, s.last_status, COALESCE(s.attempts, 0) AS attempts
FROM listed l LEFT JOIN stats s ON s.account_id = l.account_id AND s.activity_id = l.activity_id
WHERE l.activity_id IS NOT NULL AND NOT COALESCE(s.has_usable, false)
