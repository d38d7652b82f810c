-- Newest usable documents starting before their athlete's newest loaded start, not yet loaded.
WITH u AS (
  SELECT * FROM activity_details
  WHERE status = 200 AND json_valid(body) AND json_type(try_cast(body AS JSON)) = 'OBJECT'
    AND NOT regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), '(,[ \t\n\r]*[\]}])|NaN|Infinity')
), latest AS (
  SELECT activity_id, try_cast(body AS JSON) AS j FROM (
    SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY fetched_at DESC, body DESC, account_id ASC) AS rn
    FROM u
  ) WHERE rn = 1
), docs AS (
  SELECT activity_id,
         CASE WHEN json_type(j, '$.athlete.id') IN ('UBIGINT', 'BIGINT')
              THEN try_cast(json_extract_string(j, '$.athlete.id') AS BIGINT) END AS athlete_id,
         json_extract_string(j, '$.id') AS id, json_extract_string(j, '$.start_date') AS start_date
  FROM latest
), marks AS (
  SELECT athlete_id, max(start_date) AS mark FROM (
    SELECT CASE WHEN json_type(try_cast(athlete AS JSON), '$.id') IN ('UBIGINT', 'BIGINT')
                THEN try_cast(json_extract_string(try_cast(athlete AS JSON), '$.id') AS BIGINT) END AS athlete_id,
           start_date FROM activity_detail_bronze
  ) WHERE athlete_id IS NOT NULL GROUP BY athlete_id HAVING max(start_date) IS NOT NULL
)
SELECT d.athlete_id, d.activity_id, d.start_date, m.mark
FROM docs d JOIN marks m ON m.athlete_id = d.athlete_id
WHERE d.start_date IS NOT NULL AND d.start_date < m.mark
  AND NOT EXISTS (SELECT 1 FROM activity_detail_bronze b WHERE b.id = d.id)
