WITH cutoffs AS (
  SELECT hour_key, max(started_at) AS cutoff
  FROM load_runs WHERE outcome IN ('loaded', 'empty') GROUP BY hour_key
)
SELECT file_id, hour_key, (epoch_us(landed_at) - epoch_us(cutoff)) // 1000000 AS late_seconds,
       coalesce(n_rows, 0) AS n_rows
FROM ($listed_files) JOIN cutoffs USING (hour_key) LEFT JOIN ($rows_per_file) USING (file_id)
WHERE landed_at > cutoff
