WITH paused AS (
    SELECT
        *,
        event_ts >= lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) + INTERVAL 30 MINUTE
            AS follows_pause
    FROM stored_events
),
numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY user_id ORDER BY event_ts) AS visit
    FROM paused
)
SELECT
    user_id,
    min(event_ts) AS session_start,
    max(event_ts) AS session_end,
    count(*) AS event_count,
    count(DISTINCT service) AS service_count,
    count(*) FILTER (status_code NOT BETWEEN 200 AND 299) AS error_count
FROM numbered
GROUP BY user_id, visit
