-- One row per applicant and field; x is null where the value is missing.
SELECT hour_key, label, field_name, CASE WHEN isfinite(stored) THEN stored END AS x, stored
FROM (
  SELECT hour_key, serious_dlqin2yrs AS label, unnest($field_names) AS field_name,
         unnest($numbers) AS stored
  FROM loan_applicants
)
