SELECT line_id, latency_ms, latency_ms_error AS error_code FROM (${checked_fields})
