CASE WHEN field_name = 'serious_dlqin2yrs' THEN 'boolean'
     WHEN field_name IN ('revolving_utilization', 'debt_ratio') THEN 'float'
     ELSE 'int' END
