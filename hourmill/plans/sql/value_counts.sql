SELECT field_name, x::INTEGER AS field_value, count(*) AS n_rows,
       (row_number() OVER (PARTITION BY field_name ORDER BY count(*) DESC, x))::INTEGER
         AS frequency_rank
FROM ($applicant_values)
WHERE x IS NOT NULL AND field_name IN ('open_credit_lines', 'real_estate_loans', 'dependents')
GROUP BY field_name, x
