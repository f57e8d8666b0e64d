WITH points AS (
  SELECT serious_dlqin2yrs::INTEGER AS series, age::DOUBLE AS x FROM loan_applicants
  WHERE age IS NOT NULL AND serious_dlqin2yrs IS NOT NULL
)
SELECT * RENAME (series AS label_value) FROM ($automatic_histogram)
