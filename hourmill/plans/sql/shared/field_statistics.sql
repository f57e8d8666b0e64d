SELECT field_name, $statistics
FROM ($all_fields) LEFT JOIN ($applicant_values) USING (field_name)
GROUP BY field_name
