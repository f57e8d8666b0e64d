serious_dlqin2yrs, revolving_utilization,
CASE WHEN age = 0 THEN coalesce(age_fill, 0) ELSE age END AS age, late_30_59, debt_ratio,
coalesce(monthly_income, income_fill) AS monthly_income, open_credit_lines, late_90,
real_estate_loans, late_60_89, coalesce(dependents, dependents_fill) AS dependents
