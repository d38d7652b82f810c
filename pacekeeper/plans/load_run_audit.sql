-- Per load run: rows, empty rows, distinct ids and exact repeats.
WITH d AS (SELECT *, count(*) AS copies FROM activity_detail_bronze GROUP BY ALL)
SELECT upload_ts, sum(copies) AS loaded_rows,
       COALESCE(sum(copies) FILTER (WHERE id IS NULL), 0) AS empty_rows,
       count(DISTINCT id) AS distinct_ids,
       sum(copies) - count(*) AS repeated_rows
FROM d GROUP BY upload_ts
