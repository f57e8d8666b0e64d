SELECT file_id, hour_key, $typed_fields FROM ($data_lines) WHERE hour_key IS NOT NULL
