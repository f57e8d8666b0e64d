SELECT hour_key, $ledger_totals
FROM (SELECT DISTINCT hour_before AS hour_key FROM ($valid_ticks))
LEFT JOIN ($landed_typed) USING (hour_key)
GROUP BY hour_key
