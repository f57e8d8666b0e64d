SELECT run_hour, landed.*
FROM ($landed_text) landed
JOIN (SELECT DISTINCT hour_key AS run_hour, hour_before FROM ($valid_ticks))
  ON landed.hour_key = hour_before
