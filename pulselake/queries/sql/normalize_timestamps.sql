SELECT line_id, event_ts, timestamp_error AS error_code FROM (${checked_fields})
