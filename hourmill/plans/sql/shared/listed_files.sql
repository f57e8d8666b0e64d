SELECT *, $hour_of_path AS hour_key, regexp_matches(file_path, '\.[cC][sS][vV]\z') AS is_csv
FROM landing_files
