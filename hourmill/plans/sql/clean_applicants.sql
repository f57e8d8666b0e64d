SELECT file_id, row_no, hour_key, $filled_fields, $fill_count AS n_imputed
FROM ($without_outliers), ($applicant_fills)
