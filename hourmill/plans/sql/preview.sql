SELECT (row_number() OVER (ORDER BY hour_key, file_id, row_no, $fields))::INTEGER AS row_position, *
FROM loan_applicants
QUALIFY row_position <= 5
