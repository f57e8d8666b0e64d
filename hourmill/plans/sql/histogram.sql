WITH points AS (
  SELECT field_name AS series, x FROM ($applicant_values)
  WHERE x IS NOT NULL AND field_name IN ('age', 'open_credit_lines')
)
SELECT * RENAME (series AS field_name) FROM ($automatic_histogram)
