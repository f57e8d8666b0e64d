SELECT file_id, $fields FROM loan_landing
