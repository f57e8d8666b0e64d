SELECT file_id, hour_key, $fields FROM ($typed_lines)
