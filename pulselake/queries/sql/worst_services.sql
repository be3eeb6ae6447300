WITH rates AS (
    SELECT
        service,
        count(*) AS request_count,
        count(*) FILTER (status_code NOT BETWEEN 200 AND 299) AS error_count,
        error_count / request_count AS error_rate
    FROM stored_events
    WHERE service IS NOT NULL AND event_ts BETWEEN '2025-02-28 14:00:00Z' AND '2025-02-28 15:00:00Z'
    GROUP BY service
)
SELECT (row_number() OVER (ORDER BY error_rate DESC, service))::INT AS place, *
FROM rates
QUALIFY place <= 3
