SELECT file_id, count(*) AS n_rows FROM loan_landing GROUP BY file_id
