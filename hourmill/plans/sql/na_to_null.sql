SELECT file_id, row_no, hour_key, [t FOR t IN [COLUMNS($field_names)] IF NOT contains(t, 'NA')][1]
FROM ($landed_text)
