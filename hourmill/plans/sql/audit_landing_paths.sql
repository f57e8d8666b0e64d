SELECT file_id, hour_key, coalesce(r.n_rows, 0) AS n_rows,
       CASE WHEN file_path IS NULL THEN 'unlisted' WHEN hour_key IS NULL THEN 'bad_folder'
            WHEN NOT is_csv THEN 'not_csv' WHEN r.n_rows IS NULL THEN 'no_rows'
            ELSE 'ok' END AS verdict
FROM ($listed_files) FULL JOIN ($rows_per_file) r USING (file_id)
