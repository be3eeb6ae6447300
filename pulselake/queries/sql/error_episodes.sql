WITH events AS (
    SELECT
        service,
        user_id,
        time_bucket(INTERVAL 5 MINUTE, event_ts) AS bucket,
        coalesce(status_code NOT BETWEEN 200 AND 299, false) AS is_error
    FROM stored_events
    WHERE service IS NOT NULL
),
bad AS (
    SELECT
        service,
        bucket,
        avg(is_error::INT) AS rate,
        lag(bucket) OVER (PARTITION BY service ORDER BY bucket) AS previous
    FROM events
    GROUP BY service, bucket
    HAVING 5 * sum(is_error::INT) >= count(*)
),
runs AS (
    SELECT
        *,
        max(bucket) FILTER (previous IS DISTINCT FROM bucket - INTERVAL 5 MINUTE)
            OVER (PARTITION BY service ORDER BY bucket) AS episode_start
    FROM bad
)
SELECT
    service,
    episode_start,
    max(bucket) + INTERVAL 5 MINUTE AS episode_end,
    count(*) AS request_count,
    count(*) FILTER (is_error) AS error_count,
    max(rate) AS peak_error_rate,
    count(DISTINCT user_id) FILTER (is_error) AS affected_users
FROM runs JOIN events USING (service, bucket)
GROUP BY service, episode_start
