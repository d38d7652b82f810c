-- Top-level keys of usable documents that are not among the 64 column names.
WITH u AS (
  SELECT body FROM activity_details
  WHERE status = 200 AND json_valid(body) AND json_type(try_cast(body AS JSON)) = 'OBJECT'
    AND NOT regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), '(,[ \t\n\r]*[\]}])|NaN|Infinity')
)
SELECT json_key, count(*) AS rows
FROM (SELECT unnest(list_distinct(json_keys(body))) AS json_key FROM u)
WHERE json_key NOT IN (SELECT column_name FROM (DESCRIBE activity_detail_bronze))
GROUP BY json_key
