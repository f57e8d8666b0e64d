SELECT hour_key, CASE WHEN count(file_id) > 0 THEN 'ready' ELSE 'empty' END AS status,
       count(DISTINCT file_id) AS n_files, count(file_id) AS n_rows
FROM ($queued_hours) LEFT JOIN ($landed_text) USING (hour_key)
GROUP BY hour_key
