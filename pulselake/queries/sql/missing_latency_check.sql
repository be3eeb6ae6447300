SELECT
    service,
    event_ts::DATE AS event_date,
    count(*) AS event_count,
    count(*) FILTER (latency_ms IS NULL) AS missing_count,
    count(*) FILTER (latency_ms < 0) AS negative_count,
    count(*) FILTER (finished) AS finished_count,
    avg((latency_ms IS NULL)::INT) FILTER (finished) AS finished_missing_rate,
    10 * count(*) FILTER (finished AND latency_ms IS NULL) <= finished_count AS passed
FROM (SELECT *, event_type <> 'request_started' AS finished FROM stored_events)
GROUP BY service, event_date
