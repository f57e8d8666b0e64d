SELECT a.* REPLACE (coalesce(monthly_income, income_fill) AS monthly_income),
       a.monthly_income IS NULL AND income_fill IS NOT NULL AS imputed
FROM loan_applicants a, ($applicant_fills)
