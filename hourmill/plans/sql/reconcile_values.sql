WITH sent_once AS (
  SELECT * FROM ($landed_with_losses) QUALIFY count(*) OVER (PARTITION BY file_id, row_no) = 1
), pairs AS (
  SELECT file_id, unnest($field_names) AS field_name, unnest(s.numbers) AS sent,
         unnest([CASE WHEN isfinite(v) THEN v END FOR v IN t.numbers]) AS kept
  FROM (SELECT file_id, row_no, $numbers AS numbers FROM loan_applicants) t
  JOIN sent_once s USING (file_id, row_no)
)
SELECT field_name, count(file_id) AS n_compared,
       count(*) FILTER (sent IS NOT NULL AND kept IS NULL) AS n_lost,
       count(*) FILTER (sent IS NULL AND kept IS NOT NULL) AS n_invented,
       count(*) FILTER (abs(sent - kept) > CASE WHEN $target_type = 'float'
                        THEN 1e-6 * greatest(abs(sent), abs(kept)) ELSE 0 END) AS n_changed
FROM ($all_fields) LEFT JOIN pairs USING (field_name)
GROUP BY field_name
