SELECT
    processed_at::DATE AS load_date,
    service,
    strftime(event_ts, '%Y-%m-%d') AS event_date,
    hour(event_ts) AS event_hour,
    minute(event_ts) AS event_minute,
    count(*) AS request_count,
    sum(coalesce(latency_ms, 0))::BIGINT AS latency_sum,
    count(*) FILTER (status_code NOT BETWEEN 200 AND 299) AS error_count
FROM stored_events
WHERE service IS NOT NULL
GROUP BY ALL
