WITH waits AS (
  SELECT f.hour_key, (epoch_us(min(ended_at)) - epoch_us(landed_at)) / 1e6 AS wait
  FROM ($listed_files) f
  LEFT JOIN load_runs r
    ON r.hour_key = f.hour_key AND outcome = 'loaded' AND started_at >= landed_at
  WHERE f.hour_key IS NOT NULL AND is_csv
  GROUP BY f.hour_key, file_id, landed_at
)
SELECT hour_key, count(*) AS n_files, count(*) - count(wait) AS n_waiting,
       median(wait) AS median_wait, quantile_cont(wait, 0.95) AS p95_wait, max(wait) AS max_wait
FROM waits
GROUP BY hour_key
