SELECT
    service,
    event_ts::DATE AS event_date,
    count(*) AS event_count,
    count(latency_ms) AS measured_count,
    coalesce(avg(latency_ms), 0) AS on_demand_avg_ms,
    count(service) AS metric_count,
    avg(coalesce(latency_ms, 0)) FILTER (service IS NOT NULL) AS metric_avg_ms
FROM stored_events
GROUP BY ALL
