WITH windowed AS (
    SELECT
        *,
        time_bucket(INTERVAL 5 MINUTE, event_ts) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM (${on_time_events})
    WHERE service IS NOT NULL
)
SELECT
    service,
    window_start,
    window_start + INTERVAL 15 MINUTE AS window_end,
    count(*) AS request_count,
    count(*) FILTER (status_code NOT BETWEEN 200 AND 299) AS error_count,
    error_count / request_count AS error_rate
FROM windowed
GROUP BY service, window_start
HAVING error_count >= 3 AND 5 * error_count >= request_count
