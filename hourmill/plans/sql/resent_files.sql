WITH contents AS (
  SELECT file_id, list_sort(list([row_no::VARCHAR, $fields])) AS content
  FROM loan_landing GROUP BY file_id
)
SELECT file_id, min(file_id) OVER (PARTITION BY content) AS original_file_id, len(content) AS n_rows
FROM contents
QUALIFY file_id > original_file_id
