SELECT file_id, row_no, yyyy || mm || dd || hh AS hour_key, $fields FROM loan_landing
