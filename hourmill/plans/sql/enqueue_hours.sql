SELECT hour_key, hour_key[1:4] AS yyyy, hour_key[5:6] AS mm, hour_key[7:8] AS dd,
       hour_key[9:10] AS hh, strftime(tick_hour, 'yyyy=%Y/mm=%m/dd=%d/hh=%H') AS folder,
       count(DISTINCT tick_id) AS n_ticks
FROM ($valid_ticks)
GROUP BY ALL
