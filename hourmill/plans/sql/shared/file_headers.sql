SELECT file_id, count(*) FILTER (is_data) AS n_data_lines, $header_names AS agreed,
       [lower(trim(name, ' ')) FOR name IN coalesce(first(parts[2:]) FILTER (line_no = 1), [])]
         AS given
FROM ($split_lines)
GROUP BY file_id
