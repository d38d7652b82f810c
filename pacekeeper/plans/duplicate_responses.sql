-- Detail rows that occur more than once (GROUP BY treats nulls as equal).
SELECT account_id, activity_id, status, fetched_at, body, count(*) AS copies
FROM activity_details
GROUP BY account_id, activity_id, status, fetched_at, body
HAVING count(*) >= 2
