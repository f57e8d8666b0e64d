SELECT hour_key FROM load_runs WHERE outcome IN ('loaded', 'empty')
