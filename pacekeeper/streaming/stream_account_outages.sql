-- Final output: series of failed responses per account that lasted an hour or more.
WITH r AS (
  SELECT account_id, fetched_at, status NOT IN (200, 404) AS failed FROM listing_pages
  UNION ALL
  SELECT account_id, fetched_at, status NOT IN (200, 404) FROM activity_details
), numbered AS (
  SELECT *, coalesce(sum(CASE WHEN failed THEN 0 ELSE 1 END)
                     OVER (PARTITION BY account_id ORDER BY fetched_at, failed DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS series
  FROM r
), o AS (
  SELECT account_id, min(fetched_at) FILTER (WHERE failed) AS started_at, min(fetched_at) FILTER (WHERE NOT failed) AS ended_at,
         count(*) FILTER (WHERE failed) AS failures
  FROM numbered GROUP BY account_id, series
)
SELECT account_id, started_at, ended_at, failures FROM o
WHERE coalesce(ended_at, (SELECT max(fetched_at) FROM r)) - started_at >= INTERVAL 1 HOUR
