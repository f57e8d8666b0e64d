(monthly_income IS NULL AND income_fill IS NOT NULL)::INTEGER
+ (age IS NOT DISTINCT FROM 0 AND age_fill IS NOT NULL)::INTEGER
+ (dependents IS NULL AND dependents_fill IS NOT NULL)::INTEGER
