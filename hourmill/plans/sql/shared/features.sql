revolving_utilization, age, late_30_59, debt_ratio, monthly_income, open_credit_lines, late_90,
real_estate_loans, late_60_89, dependents
