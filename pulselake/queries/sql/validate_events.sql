SELECT line_id, event_id, event_ts, service, event_type, latency_ms, status_code, user_id
FROM (${judged_lines})
WHERE is_valid
