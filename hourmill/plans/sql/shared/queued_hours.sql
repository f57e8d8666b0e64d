SELECT hour_key, count(*) AS n_markers, min(created_at) AS queued_at
FROM (SELECT *, string_split(marker_key, '/')[-1] AS hour_key FROM queue_markers)
WHERE $is_real_hour
GROUP BY hour_key
