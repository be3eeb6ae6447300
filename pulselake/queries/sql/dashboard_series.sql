WITH events AS (
    SELECT *, date_trunc('minute', event_ts) AS minute_start
    FROM stored_events
    WHERE service IS NOT NULL
),
grid AS (
    SELECT service, unnest(generate_series(
        (SELECT min(minute_start) FROM events), (SELECT max(minute_start) FROM events),
        INTERVAL 1 MINUTE
    )) AS bucket_start
    FROM (SELECT DISTINCT service FROM events)
),
covering AS (SELECT *, minute_start + to_minutes(unnest(range(15))) AS bucket_start FROM events)
SELECT
    service,
    bucket_start,
    count(*) FILTER (minute_start = bucket_start) AS request_count,
    count(event_id) AS moving_count,
    sum(coalesce(latency_ms, 0)) / nullif(moving_count, 0) AS moving_avg_latency_ms,
    count(*) FILTER (status_code NOT BETWEEN 200 AND 299) / nullif(moving_count, 0)
        AS moving_error_rate
FROM grid LEFT JOIN covering USING (service, bucket_start)
GROUP BY service, bucket_start
