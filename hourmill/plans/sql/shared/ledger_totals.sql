CASE WHEN count(file_id) > 0 THEN 'loaded' ELSE 'empty' END AS status, count(file_id) AS n_rows,
count(*) FILTER (serious_dlqin2yrs) AS n_defaults
