WITH counted AS (
    SELECT
        *,
        date_trunc('minute', event_ts) AS minute_start,
        count(*) OVER (PARTITION BY service, minute_start) AS in_minute,
        coalesce(status_code NOT BETWEEN 200 AND 299, false) AS is_error
    FROM (${deduplicate_events})
    WHERE service IS NOT NULL
)
SELECT
    service,
    event_ts::DATE AS event_date,
    count(*) AS request_count,
    avg(is_error::INT) AS error_rate,
    quantile_cont(latency_ms, 0.95) AS p95_ms,
    count(DISTINCT user_id) AS user_count,
    count(DISTINCT user_id) FILTER (is_error) AS affected_users,
    first(minute_start ORDER BY in_minute DESC, minute_start) AS busiest_minute
FROM counted
GROUP BY ALL
