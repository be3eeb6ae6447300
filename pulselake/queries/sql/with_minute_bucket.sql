SELECT
    event_id,
    service,
    strftime(event_ts, '%Y-%m-%d') AS event_date,
    hour(event_ts) AS event_hour,
    minute(event_ts) AS event_minute
FROM stored_events
