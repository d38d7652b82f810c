-- Four fields per detail response; integers only when the JSON value is an integer.
WITH d AS (
  SELECT *, CASE WHEN json_valid(body)
                  AND NOT regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'),
                                         '(,[ \t\n\r]*[\]}])|NaN|Infinity')
                 THEN try_cast(body AS JSON) END AS j
  FROM activity_details
)
SELECT account_id, activity_id, status, fetched_at,
       CASE WHEN json_type(j, '$.id') IN ('UBIGINT', 'BIGINT')
            THEN try_cast(json_extract_string(j, '$.id') AS BIGINT) END AS doc_id,
       CASE WHEN json_type(j, '$.athlete.id') IN ('UBIGINT', 'BIGINT')
            THEN try_cast(json_extract_string(j, '$.athlete.id') AS BIGINT) END AS athlete_id,
       CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.start_date') END AS start_date,
       CASE WHEN json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.message') END AS message
FROM d
