-- MySQL column types of the activity table, in column order.
SELECT CAST(row_number() OVER () AS INTEGER) AS position, column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'TEXT' WHEN 'INTEGER' THEN 'INT'
                        WHEN 'BOOLEAN' THEN 'BOOLEAN' ELSE 'TIMESTAMP' END AS sql_type
FROM (DESCRIBE activity_detail_bronze)
