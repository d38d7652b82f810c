-- Final output: first listing and first usable document of each activity, where the listing came first.
WITH pages AS (
  SELECT account_id, fetched_at, try_cast(body AS JSON) AS j FROM listing_pages
  WHERE status = 200 AND json_valid(body) AND json_type(try_cast(body AS JSON)) = 'ARRAY'
    AND NOT regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), '(,[ \t\n\r]*[\]}])|NaN|Infinity')
), e AS (
  SELECT account_id, fetched_at, unnest(json_extract(j, '$[*]')) AS x FROM pages
), listed AS (
  SELECT account_id, try_cast(json_extract_string(x, '$.id') AS BIGINT) AS activity_id, min(fetched_at) AS listed_at FROM e
  WHERE json_type(x, '$.id') IN ('UBIGINT', 'BIGINT') GROUP BY 1, 2
), fetched AS (
  SELECT account_id, activity_id, min(fetched_at) AS document_at FROM activity_details
  WHERE status = 200 AND json_valid(body) AND json_type(try_cast(body AS JSON)) = 'OBJECT'
    AND NOT regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), '(,[ \t\n\r]*[\]}])|NaN|Infinity')
  GROUP BY 1, 2
)
SELECT account_id, activity_id, listed_at, document_at, (epoch_us(document_at) - epoch_us(listed_at)) / 1e6 AS delay_s
FROM listed JOIN fetched USING (account_id, activity_id) WHERE document_at >= listed_at
