SELECT
    service,
    count(latency_ms) AS sample_count,
    min(latency_ms) AS min_ms,
    quantile_cont(latency_ms, 0.5) AS p50_ms,
    quantile_cont(latency_ms, 0.95) AS p95_ms,
    quantile_cont(latency_ms, 0.99) AS p99_ms,
    max(latency_ms) AS max_ms
FROM stored_events
WHERE service IS NOT NULL
GROUP BY service
