WITH bins AS (
  SELECT field_name, count(*) FILTER (label) AS bad, count(*) FILTER (NOT label) AS good,
         10 * count(*) / sum(count(*)) OVER (PARTITION BY field_name) AS added
  FROM ($applicant_deciles)
  WHERE label IS NOT NULL AND field_name <> 'serious_dlqin2yrs'
  GROUP BY field_name, decile
), shares AS (
  SELECT field_name, (bad + added) / (nullif(sum(bad) OVER field, 0) + 10) AS b,
         (good + added) / (nullif(sum(good) OVER field, 0) + 10) AS g
  FROM bins
  WINDOW field AS (PARTITION BY field_name)
)
SELECT field_name, count(*) AS n_bins, sum((b - g) * ln(b / g)) AS information_value
FROM shares
GROUP BY field_name
