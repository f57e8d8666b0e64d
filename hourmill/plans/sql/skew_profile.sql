SELECT field_name, n_present, mean_value, p50 AS median_value,
       CASE WHEN min(x) < max(x)
            THEN avg(pow(x - mean_value, 3)) / pow(avg(pow(x - mean_value, 2)), 1.5) END AS skew
FROM ($field_statistics) LEFT JOIN ($applicant_values) USING (field_name)
WHERE field_name <> 'serious_dlqin2yrs'
GROUP BY field_name, n_present, mean_value, p50
