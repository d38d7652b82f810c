-- Final counts per source, UTC hour of arrival and status.
SELECT source, date_trunc('hour', fetched_at) AS hour, status, count(*) AS responses
FROM (SELECT 'listing' AS source, fetched_at, status FROM listing_pages
      UNION ALL SELECT 'detail', fetched_at, status FROM activity_details)
GROUP BY ALL
