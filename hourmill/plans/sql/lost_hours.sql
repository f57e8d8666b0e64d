WITH history AS (
  SELECT hour_key, count(*) AS n, last(outcome ORDER BY started_at, run_id) AS outcome
  FROM load_runs GROUP BY hour_key
)
SELECT hour_key, source_rows, target_rows, coalesce(n, 0) AS n_attempts,
       CASE WHEN n IS NULL THEN 'never_run' WHEN outcome = 'loaded' THEN 'reported_loaded'
            WHEN outcome = 'empty' THEN 'reported_empty' ELSE 'failed' END AS cause
FROM ($counts_per_hour) ANTI JOIN ($queued_hours) USING (hour_key)
LEFT JOIN history USING (hour_key)
WHERE source_rows > target_rows
