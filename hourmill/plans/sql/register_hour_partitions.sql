SELECT hour_key[1:4] AS yyyy, hour_key[5:6] AS mm, hour_key[7:8] AS dd, hour_key[9:10] AS hh,
       file_path[1:27] AS folder, count(*) FILTER (is_data) AS n_rows
FROM ($split_lines)
WHERE hour_key IS NOT NULL
GROUP BY ALL
