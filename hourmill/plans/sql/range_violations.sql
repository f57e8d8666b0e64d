SELECT field_name, count(x) AS n_present,
       count(*) FILTER (x < CASE field_name WHEN 'age' THEN 1 ELSE 0 END) AS n_below,
       count(*) FILTER (x > CASE field_name WHEN 'age' THEN 120
                                            WHEN 'revolving_utilization' THEN 1 END) AS n_above
FROM ($all_fields) LEFT JOIN ($applicant_values) USING (field_name)
WHERE field_name <> 'serious_dlqin2yrs'
GROUP BY field_name
