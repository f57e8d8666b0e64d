SELECT time_bucket(INTERVAL 5 MINUTE, landed_at) AS window_start, count(*) AS n_files,
       sum(size_bytes)::BIGINT AS total_bytes, count(*) - count(hour_key) AS n_misplaced,
       count(*) FILTER (landed_at >= strptime(hour_key, '%Y%m%d%H') + INTERVAL 1 HOUR)
         AS n_after_hour
FROM ($listed_files)
GROUP BY window_start
