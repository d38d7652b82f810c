-- Final output: each distinct detail row once.
SELECT DISTINCT account_id, activity_id, status, fetched_at, body FROM activity_details
