SELECT file_id, row_no, hour_key, reasons = '' AS accepted, reasons
FROM (
  SELECT *, concat_ws(',', CASE WHEN n_uncastable > 0 THEN 'uncastable' END,
                           CASE WHEN age <= 0 THEN 'bad_age' END,
                           CASE WHEN $is_implausibly_late THEN 'implausible_late' END) AS reasons
  FROM ($landed_with_losses)
)
