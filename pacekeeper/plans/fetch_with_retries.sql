-- Outcome per requested activity from its recorded attempts.
WITH a AS (
  SELECT DISTINCT account_id, activity_id, status, fetched_at, body FROM activity_details
), u AS (
  SELECT *, COALESCE(status = 200 AND json_valid(body) AND json_type(try_cast(body AS JSON)) = 'OBJECT'
    AND NOT regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), '(,[ \t\n\r]*[\]}])|NaN|Infinity'),
    false) AS usable
  FROM a
)
SELECT account_id, activity_id, count(*) AS attempts,
       arg_max(status, (fetched_at, status)) AS final_status,
       bool_or(usable) AS succeeded,
       min(fetched_at) FILTER (WHERE usable) AS first_ok_at
FROM u GROUP BY account_id, activity_id
