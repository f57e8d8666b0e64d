SELECT * FROM loan_applicants ANTI JOIN ($unfinished_hours) USING (hour_key)
UNION ALL
SELECT * FROM ($landed_typed) SEMI JOIN ($unfinished_hours) USING (hour_key)
