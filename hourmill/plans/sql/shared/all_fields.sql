SELECT unnest($field_names) AS field_name
