WITH successes AS (
    SELECT user_id, service, event_ts, min(event_id) AS event_id
    FROM stored_events
    WHERE status_code BETWEEN 200 AND 299
    GROUP BY ALL
)
SELECT
    e.event_id,
    e.user_id,
    e.service,
    e.event_ts,
    s.event_id AS recovery_event_id,
    (epoch_us(s.event_ts) - epoch_us(e.event_ts)) / 1e6 AS recovery_seconds
FROM stored_events AS e
ASOF LEFT JOIN successes AS s
    ON e.user_id = s.user_id AND e.service = s.service AND e.event_ts < s.event_ts
WHERE e.service IS NOT NULL AND e.status_code NOT BETWEEN 200 AND 299
