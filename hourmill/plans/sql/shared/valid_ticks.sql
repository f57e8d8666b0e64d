SELECT tick_id, date_trunc('hour', tick_at) AS tick_hour, strftime(tick_at, '%Y%m%d%H') AS hour_key,
       strftime(tick_at - INTERVAL 1 HOUR, '%Y%m%d%H') AS hour_before
FROM (SELECT *, try_strptime(tick_time, '%Y-%m-%dT%H:%M:%SZ') AS tick_at FROM clock_ticks)
WHERE strftime(tick_at, '%Y-%m-%dT%H:%M:%SZ') = tick_time AND year(tick_at) > 0
