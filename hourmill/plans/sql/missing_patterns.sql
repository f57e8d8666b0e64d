WITH listed AS (
  SELECT serious_dlqin2yrs AS label,
         [$field_names[i] FOR i IN range(2, 12)
          IF NOT coalesce(isfinite($numbers[i]), false)] AS gaps
  FROM loan_applicants
)
SELECT CASE WHEN len(gaps) = 0 THEN 'none' ELSE array_to_string(gaps, ',') END AS missing_fields,
       count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS row_share,
       count(*) FILTER (label) / count(*) AS default_rate
FROM listed
GROUP BY gaps
