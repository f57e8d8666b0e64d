SELECT a.* REPLACE (coalesce(dependents, dependents_fill) AS dependents),
       a.dependents IS NULL AND dependents_fill IS NOT NULL AS imputed
FROM loan_applicants a, ($applicant_fills)
