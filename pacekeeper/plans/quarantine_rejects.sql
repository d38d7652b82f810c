-- Refused responses of both tables, repeats kept, with the first reason that applies.
WITH r AS (
  SELECT 'listing' AS source, account_id, page, CAST(NULL AS BIGINT) AS activity_id, status, fetched_at, body,
         'ARRAY' AS expected FROM listing_pages
  UNION ALL
  SELECT 'detail', account_id, CAST(NULL AS INTEGER), activity_id, status, fetched_at, body, 'OBJECT'
  FROM activity_details
), k AS (
  SELECT *, CASE WHEN json_valid(body)
                  AND NOT regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'),
                                         '(,[ \t\n\r]*[\]}])|NaN|Infinity')
                 THEN json_type(try_cast(body AS JSON)) END AS kind
  FROM r
)
SELECT source, account_id, page, activity_id, status, fetched_at,
       CASE WHEN status IS NULL OR status <> 200 THEN 'status'
            WHEN kind IS NULL THEN 'malformed'
            WHEN kind <> expected THEN 'shape' END AS reason,
       body
FROM k
WHERE (status IS NULL OR status <> 200) OR kind IS NULL OR kind <> expected
