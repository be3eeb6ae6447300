SELECT event_id, status_code, coalesce(status_code NOT BETWEEN 200 AND 299, false) AS is_error
FROM stored_events
