SELECT field_name, $target_type AS expected_type, 'string' AS actual_type,
       count(file_id) FILTER (token IS NULL OR contains(token, 'NA')) AS n_missing,
       count(x) AS n_valid, count(file_id) - n_missing - n_valid AS n_uncastable,
       n_uncastable = 0 AS conforms
FROM ($all_fields) LEFT JOIN ($landed_values) USING (field_name)
GROUP BY field_name
