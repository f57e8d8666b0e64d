CASE WHEN trim(serious_dlqin2yrs, ' ') IN ('1', 'Y', 'y') THEN true
     WHEN trim(serious_dlqin2yrs, ' ') IN ('0', 'N', 'n') THEN false END AS serious_dlqin2yrs,
[TRY_CAST(t AS FLOAT)
 FOR t IN [COLUMNS(['revolving_utilization', 'debt_ratio'])]
 IF regexp_full_match(t, $numeral) AND isfinite(TRY_CAST(t AS FLOAT))][1],
[TRY_CAST(round(TRY_CAST(t AS DOUBLE)) AS INTEGER)
 FOR t IN [COLUMNS(['age', 'late_30_59', 'monthly_income', 'open_credit_lines', 'late_90',
                    'real_estate_loans', 'late_60_89', 'dependents'])]
 IF regexp_full_match(t, $numeral)][1]
