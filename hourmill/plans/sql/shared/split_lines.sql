SELECT *, $hour_of_path AS hour_key, line_no <> 1 AND trim(line_text, ' ') <> '' AS is_data,
       [CASE WHEN v LIKE '"%"' THEN regexp_replace(v[2:-2], '\\(["\\])', '\1', 'g') ELSE v END
        FOR v IN regexp_extract_all(',' || line_text, ',("(?:[^"\\]|\\.)*"|[^,]*)', 1)] AS parts
FROM csv_lines
