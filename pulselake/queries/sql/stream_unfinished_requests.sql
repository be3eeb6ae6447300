WITH events AS (FROM (${on_time_events}) WHERE service IS NOT NULL)
SELECT event_id, event_ts, service, user_id
FROM events AS s
WHERE event_type = 'request_started' AND NOT EXISTS (
    FROM events AS e
    WHERE e.event_type <> 'request_started' AND e.user_id = s.user_id AND e.service = s.service
        AND e.event_ts BETWEEN s.event_ts AND s.event_ts + INTERVAL 60 SECOND
)
