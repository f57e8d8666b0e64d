WITH matched AS (
  SELECT hour_key, numbers FROM ($landed_with_losses)
  INTERSECT ALL
  SELECT hour_key, [CASE WHEN isfinite(v) THEN v END FOR v IN $numbers] FROM loan_applicants
)
SELECT hour_key, count(numbers) AS n_matched, source_rows - n_matched AS n_source_only,
       target_rows - n_matched AS n_target_only
FROM ($counts_per_hour) LEFT JOIN matched USING (hour_key)
WHERE source_rows > 0 AND target_rows > 0
GROUP BY hour_key, source_rows, target_rows
