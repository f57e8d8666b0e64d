SELECT * FROM ($queued_hours) WHERE hour_key NOT IN ($finished_hours)
