WITH stored AS (
  SELECT 'loan_landing' AS table_name, * FROM (DESCRIBE loan_landing)
  UNION ALL
  SELECT 'loan_applicants', * FROM (DESCRIBE loan_applicants)
)
SELECT table_name, column_name AS field_name,
       list_position($field_names, column_name) AS field_position,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                        ELSE lower(column_type) END AS data_type,
       CASE column_type WHEN 'VARCHAR' THEN 'categorical' ELSE 'numerical' END AS kind,
       (count(*) OVER (PARTITION BY table_name, column_type = 'VARCHAR'))::INTEGER AS n_of_kind
FROM stored
WHERE field_position IS NOT NULL
