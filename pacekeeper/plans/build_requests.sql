-- Listing page 1 per account and one detail request per distinct listed id.
WITH ok AS (
  SELECT * FROM listing_pages
  WHERE status = 200 AND json_valid(body) AND json_type(try_cast(body AS JSON)) = 'ARRAY'
    AND NOT regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), '(,[ \t\n\r]*[\]}])|NaN|Infinity')
), newest AS (
  SELECT account_id, page, try_cast(body AS JSON) AS j FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, page ORDER BY fetched_at DESC, body DESC) AS rn FROM ok
  ) WHERE rn = 1
), e AS (
  SELECT account_id, j, unnest(range(least(json_array_length(j), 10)::BIGINT)) AS pos FROM newest
), ids AS (
  SELECT DISTINCT account_id,
         CASE WHEN json_type(j, '$[' || pos || '].id') IN ('UBIGINT', 'BIGINT')
              THEN try_cast(json_extract_string(j, '$[' || pos || '].id') AS BIGINT) END AS activity_id
  FROM e
)
SELECT 'list' AS kind, account_id, 1 AS page, CAST(NULL AS BIGINT) AS activity_id,
       '/api/v3/athlete/activities?page=1&per_page=10&order_by=start_date' AS path
FROM accounts
UNION ALL
SELECT 'detail', account_id, CAST(NULL AS INTEGER), activity_id, '/api/v3/activities/' || activity_id
FROM ids WHERE activity_id IS NOT NULL
