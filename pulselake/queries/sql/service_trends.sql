WITH hours AS (
    SELECT
        service,
        date_trunc('hour', event_ts) AS hour_start,
        count(*) AS n,
        count(*) FILTER (status_code NOT BETWEEN 200 AND 299) AS errors,
        sum(latency_ms) AS latency,
        count(latency_ms) AS measured
    FROM stored_events
    WHERE service IS NOT NULL
    GROUP BY ALL
)
SELECT
    h.service,
    h.hour_start,
    h.n AS request_count,
    h.latency / h.measured AS avg_latency_ms,
    h.errors / h.n AS error_rate,
    max(e.latency / e.measured) FILTER (e.hour_start = h.hour_start - INTERVAL 1 HOUR)
        AS previous_latency_ms,
    max(e.errors / e.n) FILTER (e.hour_start = h.hour_start - INTERVAL 1 HOUR)
        AS previous_error_rate,
    sum(e.latency) / sum(e.measured) AS baseline_latency_ms,
    sum(e.errors) / sum(e.n) AS baseline_error_rate,
    coalesce(2 * h.latency * sum(e.measured) > 3 * sum(e.latency) * h.measured, false) AS slowdown,
    coalesce(h.errors >= 3 AND h.errors * sum(e.n) > 2 * sum(e.errors) * h.n, false) AS error_spike
FROM hours AS h
LEFT JOIN hours AS e
    ON e.service = h.service
    AND e.hour_start BETWEEN h.hour_start - INTERVAL 24 HOUR AND h.hour_start - INTERVAL 1 HOUR
GROUP BY h.service, h.hour_start, h.n, h.errors, h.latency, h.measured
