-- Calls per account by outcome over both response tables.
WITH c AS (
  SELECT account_id, status, fetched_at, body FROM listing_pages
  UNION ALL
  SELECT account_id, status, fetched_at, body FROM activity_details
), k AS (
  SELECT *, COALESCE(json_valid(body)
                AND NOT regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'),
                                       '(,[ \t\n\r]*[\]}])|NaN|Infinity'), false) AS wellformed
  FROM c
)
SELECT a.account_id,
       count(k.account_id) AS calls,
       count(*) FILTER (WHERE k.status = 200) AS ok,
       count(*) FILTER (WHERE k.status = 429) AS throttled,
       count(*) FILTER (WHERE k.status = 401) AS unauthorized,
       count(*) FILTER (WHERE k.status = 404) AS not_found,
       count(*) FILTER (WHERE k.status BETWEEN 500 AND 599) AS server_error,
       count(*) FILTER (WHERE k.status = 200 AND NOT k.wellformed) AS malformed,
       max(k.fetched_at) FILTER (WHERE k.status = 200) AS last_ok_at
FROM accounts a LEFT JOIN k ON a.account_id = k.account_id
GROUP BY a.account_id
