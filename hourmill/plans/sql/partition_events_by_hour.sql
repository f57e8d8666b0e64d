SELECT strftime(ts, '%Y%m%d%H') AS hour_key, strftime(ts, '%Y') AS yyyy, strftime(ts, '%m') AS mm,
       strftime(ts, '%d') AS dd, strftime(ts, '%H') AS hh,
       strftime(ts, 'yyyy=%Y/mm=%m/dd=%d/hh=%H') AS folder, count(*) AS n_rows
FROM events
WHERE ts IS NOT NULL
GROUP BY ALL
