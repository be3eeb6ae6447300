SELECT DISTINCT
    request_id, e.event_id IS NOT NULL AS found, r.event_id,
    event_ts, e.service, e.event_type, latency_ms, status_code, user_id
FROM api_requests AS r LEFT JOIN stored_events AS e ON r.event_id = e.event_id
WHERE endpoint = 'get_event'
