SELECT file_id, row_no, hour_key, $fields,
       len(parts) <> 12 OR (parts[1] <> '' AND row_no IS NULL) AS malformed
FROM ($data_lines)
WHERE hour_key IS NOT NULL
