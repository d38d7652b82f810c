-- The map object of each newest usable document; leaves only of their JSON type.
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
SELECT activity_id,
       CASE WHEN json_type(j, '$.map.id') = 'VARCHAR' THEN json_extract_string(j, '$.map.id') END AS map_id,
       CASE WHEN json_type(j, '$.map.polyline') = 'VARCHAR' THEN json_extract_string(j, '$.map.polyline') END AS polyline,
       CASE WHEN json_type(j, '$.map.summary_polyline') = 'VARCHAR' THEN json_extract_string(j, '$.map.summary_polyline') END AS summary_polyline,
       CASE WHEN json_type(j, '$.map.resource_state') IN ('UBIGINT', 'BIGINT')
            THEN try_cast(json_extract_string(j, '$.map.resource_state') AS INTEGER) END AS resource_state
FROM latest WHERE json_type(j, '$.map') = 'OBJECT'
