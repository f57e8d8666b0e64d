WITH vals AS ($applicant_values), summary AS (
  SELECT *, (SELECT count(*) FROM loan_applicants) AS n_rows FROM ($field_statistics)
)
SELECT field_name,
       unnest(['count', 'mean', 'std', 'min', 'p25', 'p50', 'p75', 'max', 'missing',
               'missing_share']) AS metric,
       unnest([n_present, mean_value, std_value, min_value, p25, p50, p75, max_value,
               n_rows - n_present, (n_rows - n_present) / nullif(n_rows, 0)]) AS figure
FROM summary
UNION ALL
SELECT 'serious_dlqin2yrs', 'positive_rate',
       count(*) FILTER (serious_dlqin2yrs) / nullif(count(*), 0)
FROM loan_applicants
UNION ALL
SELECT field_name, unnest(['whisker_low', 'whisker_high', 'outliers']),
       unnest([whisker_low, whisker_high, n_below + n_above])
FROM ($field_boxes)
WHERE field_name = 'revolving_utilization'
UNION ALL
SELECT field_name, 'count_' || x::BIGINT, count(*)
FROM vals
WHERE x IS NOT NULL
  AND field_name IN ('serious_dlqin2yrs', 'open_credit_lines', 'real_estate_loans', 'dependents')
GROUP BY ALL
