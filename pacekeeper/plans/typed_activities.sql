-- Newest load per integer id (ties: greatest name), typed.
WITH r AS (
  SELECT *, try_cast(athlete AS JSON) AS a FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY upload_ts DESC, name DESC NULLS LAST, athlete DESC NULLS LAST,
                                 start_date DESC NULLS LAST, type DESC NULLS LAST, sport_type DESC NULLS LAST,
                                 distance DESC NULLS LAST, moving_time DESC NULLS LAST, elapsed_time DESC NULLS LAST,
                                 total_elevation_gain DESC NULLS LAST, average_speed DESC NULLS LAST,
                                 calories DESC NULLS LAST, gear_id DESC NULLS LAST) AS rn
    FROM activity_detail_bronze WHERE id IS NOT NULL
  ) WHERE rn = 1 AND regexp_matches(id, '^-?[0-9]+$') AND try_cast(id AS BIGINT) IS NOT NULL
)
SELECT CAST(id AS BIGINT) AS activity_id,
       CASE WHEN json_type(a, '$.id') IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract_string(a, '$.id') AS BIGINT) END AS athlete_id,
       CASE WHEN regexp_matches(start_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$')
            THEN try_strptime(start_date, '%Y-%m-%dT%H:%M:%SZ') END AS start_time,
       type, sport_type,
       try_cast(distance AS DOUBLE) AS distance_m, try_cast(moving_time AS DOUBLE) AS moving_time_s,
       try_cast(elapsed_time AS DOUBLE) AS elapsed_time_s, try_cast(total_elevation_gain AS DOUBLE) AS elevation_gain_m,
       try_cast(average_speed AS DOUBLE) AS average_speed, try_cast(calories AS DOUBLE) AS calories
FROM r
