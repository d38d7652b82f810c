-- Walk pages 1, 2, ... per account until a short, failed or missing page; page size from page 1.
WITH RECURSIVE chosen AS (
  SELECT account_id, page, per_page, status, body FROM (
    SELECT l.*, row_number() OVER (PARTITION BY l.account_id, l.page
                                   ORDER BY fetched_at DESC, status DESC, body DESC) AS rn
    FROM listing_pages l JOIN accounts a ON a.account_id = l.account_id
  ) WHERE rn = 1
), k AS (
  SELECT *, CASE WHEN arr THEN json_array_length(body) END AS len FROM (
    SELECT *, COALESCE(json_valid(body) AND json_type(try_cast(body AS JSON)) = 'ARRAY'
      AND NOT regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), '(,[ \t\n\r]*[\]}])|NaN|Infinity'),
      false) AS arr
    FROM chosen)
), walk AS (
  SELECT account_id, page, per_page AS size, status, body, arr, len FROM k WHERE page = 1
  UNION ALL
  SELECT k.account_id, k.page, w.size, k.status, k.body, k.arr, k.len
  FROM walk w JOIN k ON k.account_id = w.account_id AND k.page = w.page + 1
  WHERE w.status = 200 AND w.arr AND w.len >= w.size
), e AS (
  SELECT account_id, page, try_cast(body AS JSON) AS j, unnest(range(len::BIGINT)) AS pos
  FROM walk WHERE status = 200 AND arr
)
SELECT account_id, page, CAST(pos AS INTEGER) AS pos,
       CASE WHEN json_type(j, '$[' || pos || '].id') IN ('UBIGINT', 'BIGINT')
            THEN try_cast(json_extract_string(j, '$[' || pos || '].id') AS BIGINT) END AS activity_id
FROM e
