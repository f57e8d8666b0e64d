SELECT * FROM ($landed_typed) WHERE hour_key = (SELECT min(hour_key) FROM ($queued_hours))
