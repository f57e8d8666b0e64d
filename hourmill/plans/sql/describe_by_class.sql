SELECT label::INTEGER AS label_value, field_name, $statistics
FROM ($applicant_values)
WHERE label IS NOT NULL AND field_name <> 'serious_dlqin2yrs'
GROUP BY ALL
