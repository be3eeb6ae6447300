WITH calls (call_name, service, start_ts, end_ts) AS (
    VALUES
        ('everything', NULL, '-infinity', 'infinity'),
        ('search', 'search', '-infinity', 'infinity'),
        ('payments_hour', 'payments', '2025-02-28 14:00:00Z', '2025-02-28 15:00:00Z'),
        ('long_ago', 'auth', '-infinity', '2000-01-01 00:00:00Z')
)
SELECT
    call_name,
    calls.service,
    count(event_id) AS request_count,
    coalesce(avg(latency_ms), 0) AS avg_latency_ms,
    avg(coalesce(status_code NOT BETWEEN 200 AND 299, false)::INT) AS error_rate
FROM calls
LEFT JOIN stored_events AS e
    ON (calls.service IS NULL OR calls.service = e.service)
    AND event_ts BETWEEN start_ts::TIMESTAMPTZ AND end_ts::TIMESTAMPTZ
GROUP BY ALL
