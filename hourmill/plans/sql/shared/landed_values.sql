SELECT file_id, row_no, day_key, hour_key, unnest($field_names) AS field_name,
       unnest(texts) AS token, unnest(numbers) AS x
FROM ($landed_with_losses)
