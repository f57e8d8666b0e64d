SELECT file_id, line_no, line_text, len(parts)::INTEGER AS n_values,
       CASE WHEN n_values < 12 THEN 'too_few_values'
            WHEN n_values > 12 THEN 'too_many_values'
            WHEN parts[2] = 'SeriousDlqin2yrs' THEN 'repeated_header'
            WHEN parts[1] <> '' AND row_no IS NULL THEN 'bad_row_no' END AS reason
FROM ($data_lines)
WHERE reason IS NOT NULL
