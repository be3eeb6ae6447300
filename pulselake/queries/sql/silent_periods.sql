SELECT
    service,
    event_ts AS silent_from,
    lead(event_ts) OVER (PARTITION BY service ORDER BY event_ts) AS silent_until,
    (epoch_us(silent_until) - epoch_us(event_ts)) / 1e6 AS silent_seconds
FROM stored_events
WHERE service IS NOT NULL
QUALIFY silent_seconds > 300
