SELECT
    service,
    event_ts::DATE AS event_date,
    (row_number() OVER (
        PARTITION BY service, event_date ORDER BY latency_ms DESC, event_ts, event_id
    ))::INT AS place,
    event_id, event_ts, event_type, latency_ms, status_code, user_id
FROM stored_events
WHERE service IS NOT NULL AND latency_ms IS NOT NULL
QUALIFY place <= 10
