SELECT *, CASE WHEN regexp_full_match(parts[1], '[+-]?[0-9]+')
               THEN TRY_CAST(parts[1] AS BIGINT) END AS row_no,
       nullif(parts[2], '') AS serious_dlqin2yrs, nullif(parts[3], '') AS revolving_utilization,
       nullif(parts[4], '') AS age, nullif(parts[5], '') AS late_30_59,
       nullif(parts[6], '') AS debt_ratio, nullif(parts[7], '') AS monthly_income,
       nullif(parts[8], '') AS open_credit_lines, nullif(parts[9], '') AS late_90,
       nullif(parts[10], '') AS real_estate_loans, nullif(parts[11], '') AS late_60_89,
       nullif(parts[12], '') AS dependents
FROM ($split_lines)
WHERE is_data
