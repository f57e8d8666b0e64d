SELECT a.* REPLACE (CASE WHEN age = 0 THEN age_fill ELSE age END AS age),
       a.age IS NOT DISTINCT FROM 0 AS imputed
FROM loan_applicants a, ($applicant_fills)
