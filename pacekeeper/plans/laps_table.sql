-- One row per lap of each newest usable document.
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
  SELECT activity_id, j, unnest(range(json_array_length(j, '$.laps')::BIGINT)) AS pos FROM latest
  WHERE json_type(j, '$.laps') = 'ARRAY'
), f AS (SELECT activity_id, pos, j, '$.laps[' || pos || ']' AS p FROM e)
SELECT activity_id, CAST(pos AS INTEGER) AS pos,
       CASE WHEN json_type(j, p || '.id') IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract_string(j, p || '.id') AS BIGINT) END AS lap_id,
       CASE WHEN json_type(j, p || '.lap_index') IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract_string(j, p || '.lap_index') AS INTEGER) END AS lap_index,
       CASE WHEN json_type(j, p || '.elapsed_time') IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract_string(j, p || '.elapsed_time') AS BIGINT) END AS elapsed_time,
       CASE WHEN json_type(j, p || '.moving_time') IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract_string(j, p || '.moving_time') AS BIGINT) END AS moving_time,
       CASE WHEN json_type(j, p || '.distance') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(j, p || '.distance') AS DOUBLE) END AS distance
FROM f
