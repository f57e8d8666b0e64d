WITH ticks AS ($valid_ticks), calendar AS (
  SELECT unnest(generate_series(min(tick_hour), max(tick_hour), INTERVAL 1 HOUR)) AS starts_at
  FROM ticks
)
SELECT hour_key, coalesce(t.n, 0) AS n_ticks, coalesce(r.n, 0) AS n_rows, t.n IS NULL AS missed
FROM (SELECT strftime(starts_at, '%Y%m%d%H') AS hour_key FROM calendar)
LEFT JOIN (SELECT hour_key, count(DISTINCT tick_id) AS n FROM ticks GROUP BY ALL) t USING (hour_key)
LEFT JOIN (SELECT hour_key, count(*) AS n FROM ($landed_text) GROUP BY ALL) r USING (hour_key)
