('revolving_utilization', 'debt_ratio', 'monthly_income')
