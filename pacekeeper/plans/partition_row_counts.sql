-- Usable details per UTC date of their start_date (null when the text is not an ISO UTC time).
WITH u AS (
  SELECT try_cast(body AS JSON) AS j FROM activity_details
  WHERE status = 200 AND json_valid(body) AND json_type(try_cast(body AS JSON)) = 'OBJECT'
    AND NOT regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), '(,[ \t\n\r]*[\]}])|NaN|Infinity')
), s AS (SELECT json_extract_string(j, '$.start_date') AS start_date FROM u)
SELECT CAST(CASE WHEN regexp_matches(start_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$')
                 THEN try_strptime(start_date, '%Y-%m-%dT%H:%M:%SZ') END AS DATE) AS dt,
       count(*) AS rows
FROM s GROUP BY ALL
