WITH versions AS (
  SELECT unnest(['monthly_income', 'age', 'dependents']) AS field_name,
         unnest([monthly_income, age, dependents]) AS original,
         unnest([CASE WHEN monthly_income IS NULL THEN income_fill END,
                 CASE WHEN age = 0 THEN age_fill END,
                 CASE WHEN dependents IS NULL THEN dependents_fill END]) AS replacement
  FROM ($applicant_fills) LEFT JOIN loan_applicants ON true
), stages AS (
  SELECT field_name, 'before' AS stage, original::DOUBLE AS x, NULL AS replacement FROM versions
  UNION ALL
  SELECT field_name, 'after', coalesce(replacement, original), replacement FROM versions
)
SELECT * EXCLUDE (min_value, max_value)
FROM (
  SELECT field_name, stage, count(replacement) AS n_imputed, $statistics FROM stages GROUP BY ALL
)
