-- Newest 10 distinct activities per athlete by start_date text (nulls last), ties by numeric id.
WITH b AS (
  SELECT id, start_date, try_cast(athlete AS JSON) AS a FROM activity_detail_bronze
), k AS (
  SELECT CASE WHEN json_type(a, '$.id') IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract_string(a, '$.id') AS BIGINT) END AS athlete_id,
         id, start_date FROM b
), acts AS (
  SELECT athlete_id, id, max(start_date) AS start_date FROM k
  WHERE id IS NOT NULL AND athlete_id IS NOT NULL GROUP BY athlete_id, id
)
SELECT athlete_id, CAST(rank AS INTEGER) AS rank, id, start_date FROM (
  SELECT *, row_number() OVER (PARTITION BY athlete_id
                               ORDER BY start_date DESC NULLS LAST, try_cast(id AS BIGINT) DESC NULLS LAST, id DESC) AS rank
  FROM acts
) WHERE rank <= 10
