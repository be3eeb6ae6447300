WITH winners AS (
    SELECT * FROM (${judged_lines})
    WHERE is_valid AND abs(epoch_us(event_ts) - epoch_us(received_at)) <= 600000000
    QUALIFY row_number() OVER (
        PARTITION BY event_id, date_trunc('hour', event_ts)
        ORDER BY event_ts DESC, service DESC NULLS LAST, event_type DESC,
            latency_ms DESC NULLS LAST, status_code DESC NULLS LAST, user_id DESC,
            processed_at DESC, processed_by DESC
    ) = 1
)
SELECT
    service,
    strftime(event_ts, '%Y-%m-%d') AS event_date,
    hour(event_ts) AS event_hour,
    minute(event_ts) AS event_minute,
    count(*) AS request_count,
    avg(coalesce(latency_ms, 0)) AS avg_latency_ms,
    avg(coalesce(status_code NOT BETWEEN 200 AND 299, false)::INT) AS error_rate
FROM winners
WHERE service IS NOT NULL
GROUP BY ALL
