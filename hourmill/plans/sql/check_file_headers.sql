SELECT file_id,
       CASE WHEN given = agreed THEN 'ok' WHEN list_sort(given) = list_sort(agreed) THEN 'reordered'
            WHEN NOT list_has_any(given, agreed) THEN 'no_header' ELSE 'different' END AS verdict,
       len([name FOR name IN agreed IF NOT list_contains(given, name)])::INTEGER AS n_missing,
       len([name FOR name IN given IF NOT list_contains(agreed, name)])::INTEGER AS n_unknown,
       n_data_lines
FROM ($file_headers)
