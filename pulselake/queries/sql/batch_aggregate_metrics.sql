WITH calls AS (FROM (${logged_calls}) WHERE endpoint = 'aggregate_metrics'),
answers AS (
    SELECT
        request_id,
        count(*) AS n,
        avg(latency_ms) AS latency,
        avg(coalesce(status_code NOT BETWEEN 200 AND 299, false)::INT) AS rate
    FROM calls AS c JOIN stored_events AS e ON event_ts BETWEEN start_ts AND end_ts
    WHERE c.service IS NULL OR c.service = e.service
    GROUP BY request_id
)
SELECT
    request_id,
    service,
    unknown_service AS rejected,
    if(rejected, NULL, coalesce(n, 0)) AS request_count,
    if(rejected, NULL, coalesce(latency, 0)) AS avg_latency_ms,
    if(rejected, NULL, coalesce(rate, 0)) AS error_rate
FROM calls LEFT JOIN answers USING (request_id)
