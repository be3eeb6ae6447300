SELECT 'failures' AS call_name, * FROM stored_events WHERE event_type = 'request_failed'
UNION ALL
SELECT 'window', * FROM stored_events
WHERE event_ts BETWEEN '2025-02-28 14:00:00Z' AND '2025-02-28 16:00:00Z'
UNION ALL
SELECT 'auth_since', * FROM stored_events
WHERE service = 'auth' AND event_ts >= '2025-03-03 12:00:00Z'
UNION ALL
SELECT 'payment_failures', * FROM stored_events
WHERE service = 'payments' AND event_type = 'request_failed' AND event_ts <= '2025-02-28 15:00:00Z'
