SELECT field_name, token, count(*) AS n_rows, count(DISTINCT file_id) AS n_files,
       contains(token, 'NA') AS caught
FROM ($landed_values)
WHERE token IS NOT NULL AND x IS NULL
GROUP BY field_name, token
