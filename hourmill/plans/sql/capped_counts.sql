SELECT field_name, x::INTEGER AS field_value, count(*) AS n_rows,
       (row_number() OVER (PARTITION BY field_name ORDER BY x))::INTEGER AS bar_no
FROM ($applicant_values)
WHERE x <= 10 AND field_name IN ('real_estate_loans', 'dependents')
GROUP BY field_name, x
