WITH old_values AS ($applicant_values), cuts AS (
  SELECT field_name, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS cuts
  FROM (
    SELECT field_name, list_sort(list(x) FILTER (x IS NOT NULL)) AS sorted
    FROM ($all_fields) LEFT JOIN old_values USING (field_name)
    WHERE field_name IN ('age', 'revolving_utilization', 'monthly_income')
    GROUP BY field_name
  )
), counts AS (
  SELECT day_key, field_name, count(*) AS n,
         CASE WHEN x IS NULL THEN 10 ELSE len([c FOR c IN cuts IF c < x]) END AS bin
  FROM (
    SELECT day_key, field_name, x FROM ($landed_values)
    UNION ALL
    SELECT NULL, field_name, x FROM old_values
  ) JOIN cuts USING (field_name)
  GROUP BY day_key, field_name, bin
), all_bins AS (
  SELECT day_key, field_name, sum(n)::BIGINT AS n_rows, unnest(range(11)) AS bin
  FROM counts WHERE day_key IS NOT NULL GROUP BY day_key, field_name
), shares AS (
  SELECT day_key, field_name, n_rows, (coalesce(n, 0) + 0.5) / (n_rows + 5.5) AS d,
         (coalesce(n_old, 0) + 0.5) / ((SELECT count(*) FROM loan_applicants) + 5.5) AS t
  FROM all_bins
  LEFT JOIN counts USING (day_key, field_name, bin)
  LEFT JOIN (SELECT field_name, bin, n AS n_old FROM counts WHERE day_key IS NULL)
    USING (field_name, bin)
)
SELECT day_key, field_name, n_rows, sum((d - t) * ln(d / t)) AS drift FROM shares GROUP BY ALL
