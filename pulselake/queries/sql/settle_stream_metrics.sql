WITH judged AS (
    SELECT
        *,
        abs(epoch_us(event_ts) - epoch_us(processed_at)) <= 600000000 AS on_time,
        date_trunc('hour', processed_at) = '2025-03-01 10:00:00Z' AS held_up
    FROM stored_events
),
marked AS (
    SELECT *, max(event_ts) FILTER (on_time AND NOT held_up) OVER () - INTERVAL 20 MINUTE AS mark
    FROM judged
)
SELECT
    service,
    date_trunc('minute', event_ts) AS bucket_start,
    count(*) AS request_count,
    avg(coalesce(latency_ms, 0)) AS avg_latency_ms,
    avg(coalesce(status_code NOT BETWEEN 200 AND 299, false)::INT) AS error_rate,
    count(*) FILTER (NOT on_time OR (held_up AND event_ts < mark)) AS settled_count
FROM marked
WHERE service IS NOT NULL
GROUP BY ALL
