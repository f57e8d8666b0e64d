SELECT hour_key, (row_number() OVER (ORDER BY hour_key))::INTEGER AS queue_position, n_markers,
       queued_at, count(run_id) AS n_attempts
FROM ($unfinished_hours) LEFT JOIN load_runs USING (hour_key)
GROUP BY hour_key, n_markers, queued_at
