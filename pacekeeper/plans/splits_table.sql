-- One row per split number of splits_metric; a repeated number keeps the later element.
WITH u AS (
  SELECT * FROM activity_details
  WHERE status = 200 AND json_valid(body) AND json_type(try_cast(body AS JSON)) = 'OBJECT'
    AND NOT regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), '(,[ \t\n\r]*[\]}])|NaN|Infinity')
), latest AS (
  SELECT activity_id, try_cast(body AS JSON) AS j FROM (
    SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY fetched_at DESC, body DESC, account_id ASC) AS rn
    FROM u
  ) WHERE rn = 1
)
, e AS (
  SELECT activity_id, j, unnest(range(json_array_length(j, '$.splits_metric')::BIGINT)) AS pos FROM latest
  WHERE json_type(j, '$.splits_metric') = 'ARRAY'
), f AS (SELECT activity_id, pos, j, '$.splits_metric[' || pos || ']' AS p FROM e
), r AS (
  SELECT activity_id, pos,
       CASE WHEN json_type(j, p || '.split') IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract_string(j, p || '.split') AS INTEGER) END AS split,
       CASE WHEN json_type(j, p || '.distance') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(j, p || '.distance') AS DOUBLE) END AS distance,
       CASE WHEN json_type(j, p || '.elevation_difference') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(j, p || '.elevation_difference') AS DOUBLE) END AS elevation_difference,
       CASE WHEN json_type(j, p || '.average_speed') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(j, p || '.average_speed') AS DOUBLE) END AS average_speed,
       CASE WHEN json_type(j, p || '.elapsed_time') IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract_string(j, p || '.elapsed_time') AS BIGINT) END AS elapsed_time,
       CASE WHEN json_type(j, p || '.moving_time') IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract_string(j, p || '.moving_time') AS BIGINT) END AS moving_time,
       CASE WHEN json_type(j, p || '.pace_zone') IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract_string(j, p || '.pace_zone') AS INTEGER) END AS pace_zone
  FROM f
)
SELECT activity_id, split, distance, elevation_difference, average_speed, elapsed_time, moving_time, pace_zone
FROM (SELECT *, row_number() OVER (PARTITION BY activity_id, split ORDER BY pos DESC) AS rn FROM r) WHERE rn = 1
