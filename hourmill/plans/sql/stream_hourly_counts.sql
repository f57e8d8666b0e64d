SELECT hour_key, count(*) AS n_rows, count(*) FILTER (landed_at <= deadline) AS n_on_time,
       count(*) FILTER (landed_at > deadline) AS n_late, count(*) - count(landed_at) AS n_unlisted
FROM (
  SELECT *, try_strptime(hour_key, '%Y%m%d%H') + INTERVAL 65 MINUTE AS deadline FROM ($landed_text)
) LEFT JOIN landing_files USING (file_id)
WHERE $is_real_hour
GROUP BY hour_key
