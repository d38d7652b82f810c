-- Newest usable detail per activity; ties: larger body, then smaller account.
WITH u AS (
  SELECT * FROM activity_details
  WHERE status = 200 AND json_valid(body) AND json_type(try_cast(body AS JSON)) = 'OBJECT'
    AND NOT regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), '(,[ \t\n\r]*[\]}])|NaN|Infinity')
)
SELECT activity_id, account_id, fetched_at, body, n_fetches
FROM (
  SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY fetched_at DESC, body DESC, account_id ASC) AS rn,
         count(*) OVER (PARTITION BY activity_id) AS n_fetches
  FROM u
) WHERE rn = 1
