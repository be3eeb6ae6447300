SELECT
    as_of,
    service,
    max(event_ts) AS latest_event_ts,
    (epoch_us(as_of) - epoch_us(max(event_ts))) / 1e6 AS lag_seconds
FROM generate_series(
    TIMESTAMPTZ '2025-02-27 00:15:00Z', TIMESTAMPTZ '2025-03-04 06:00:00Z', INTERVAL 15 MINUTE
) AS clocks (as_of)
JOIN event_history ON processed_at <= as_of
WHERE service IS NOT NULL AND event_ts <= processed_at
GROUP BY as_of, service
