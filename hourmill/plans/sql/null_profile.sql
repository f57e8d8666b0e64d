SELECT field_name, count(hour_key) AS n_rows,
       n_rows - count(*) FILTER (NOT isnan(stored)) AS n_missing,
       n_missing / nullif(n_rows, 0) AS missing_share
FROM ($all_fields) LEFT JOIN ($applicant_values) USING (field_name)
GROUP BY field_name
