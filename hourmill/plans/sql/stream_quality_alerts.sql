SELECT file_id, row_no, hour_key, field_name, x::INTEGER AS field_value,
       CASE field_name WHEN 'age' THEN 'bad_age' ELSE 'implausible_late' END AS alert
FROM ($landed_values)
WHERE CASE field_name WHEN 'age' THEN x <= 0 WHEN 'late_30_59' THEN x > 24
                      WHEN 'late_60_89' THEN x > 12 WHEN 'late_90' THEN x > 8 END
