SELECT * FROM stored_events WHERE service IS NOT NULL
