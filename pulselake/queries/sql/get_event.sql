SELECT * FROM stored_events WHERE event_id IN ('evt-000000000000', '', 'evt-unknown')
