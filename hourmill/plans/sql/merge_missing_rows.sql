SELECT *, false AS inserted FROM loan_applicants
UNION ALL
SELECT *, true
FROM ($landed_typed) s
ANTI JOIN loan_applicants t ON s.file_id = t.file_id AND s.row_no IS NOT DISTINCT FROM t.row_no
WHERE hour_key IN ($finished_hours)
