SELECT *, (CASE WHEN x IS NULL THEN 0 ELSE 1 + 10 * smaller // n END)::INTEGER AS decile
FROM (
  SELECT *, rank() OVER (PARTITION BY field_name ORDER BY x NULLS LAST) - 1 AS smaller,
         count(x) OVER (PARTITION BY field_name) AS n
  FROM ($applicant_values)
)
