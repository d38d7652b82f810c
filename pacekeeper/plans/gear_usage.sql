-- Per gear id over the newest load of each integer id.
WITH r AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY upload_ts DESC, name DESC NULLS LAST, athlete DESC NULLS LAST,
                                 start_date DESC NULLS LAST, type DESC NULLS LAST, sport_type DESC NULLS LAST,
                                 distance DESC NULLS LAST, moving_time DESC NULLS LAST, elapsed_time DESC NULLS LAST,
                                 total_elevation_gain DESC NULLS LAST, average_speed DESC NULLS LAST,
                                 calories DESC NULLS LAST, gear_id DESC NULLS LAST) AS rn
    FROM activity_detail_bronze WHERE id IS NOT NULL
  ) WHERE rn = 1 AND regexp_matches(id, '^-?[0-9]+$') AND try_cast(id AS BIGINT) IS NOT NULL
)
SELECT gear_id, count(*) AS activities, sum(try_cast(distance AS DOUBLE)) AS distance_m,
       max(CASE WHEN regexp_matches(start_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$')
                THEN try_strptime(start_date, '%Y-%m-%dT%H:%M:%SZ') END) AS last_used
FROM r WHERE gear_id IS NOT NULL GROUP BY gear_id
