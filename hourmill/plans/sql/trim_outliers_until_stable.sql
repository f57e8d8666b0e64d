WITH RECURSIVE steps(field_name, round_no, n_start, fence_low, fence_high, remaining) AS (
  SELECT field_name, 0, NULL::BIGINT, NULL::DOUBLE, NULL::DOUBLE, list(x)
  FROM ($applicant_values)
  WHERE x IS NOT NULL AND field_name IN $skewed_fields
  GROUP BY field_name
  UNION ALL
  SELECT field_name, round_no + 1, len(remaining), low, high,
         [x FOR x IN remaining IF x BETWEEN low AND high]
  FROM (
    SELECT *, list_aggregate(remaining, 'quantile_cont', 0.25) AS p25,
           list_aggregate(remaining, 'quantile_cont', 0.75) AS p75,
           p25 - 1.5 * (p75 - p25) AS low, p75 + 1.5 * (p75 - p25) AS high
    FROM steps
    WHERE len(remaining) IS DISTINCT FROM n_start
  )
)
SELECT field_name, round_no, n_start, n_start - len(remaining) AS n_removed, fence_low, fence_high
FROM steps
WHERE round_no > 0
