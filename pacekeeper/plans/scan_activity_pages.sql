-- Page 1 of every account: the newest recorded response (ties: larger status, larger body).
SELECT account_id, page, status, body FROM (
  SELECT l.*, row_number() OVER (PARTITION BY l.account_id, l.page
                                 ORDER BY fetched_at DESC, status DESC, body DESC) AS rn
  FROM listing_pages l JOIN accounts a ON a.account_id = l.account_id
  WHERE l.page = 1
) WHERE rn = 1
