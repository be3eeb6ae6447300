SELECT
    service,
    strftime(event_ts, '%Y-%m-%d') AS event_date,
    hour(event_ts) AS event_hour,
    minute(event_ts) AS event_minute,
    count(*) AS request_count,
    avg(coalesce(latency_ms, 0)) AS avg_latency_ms,
    avg(coalesce(status_code NOT BETWEEN 200 AND 299, false)::INT) AS error_rate,
    false AS backfilled
FROM (${early_events})
WHERE service IS NOT NULL AND event_ts::DATE <> '2025-03-01'
GROUP BY ALL
UNION ALL
SELECT *, true FROM (${minute_metrics}) WHERE event_date = '2025-03-01'
