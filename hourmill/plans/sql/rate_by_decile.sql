SELECT field_name, decile, min(x) AS min_value, max(x) AS max_value, count(*) AS n_rows,
       count(*) FILTER (label) AS n_defaults, n_defaults / n_rows AS default_rate
FROM ($applicant_deciles)
WHERE field_name IN $skewed_fields
GROUP BY field_name, decile
