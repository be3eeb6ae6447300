WITH counted AS (
    SELECT
        *,
        if(status_code IS NULL, 'none', left(status_code::VARCHAR, 1) || 'xx') AS status_class,
        count(*) OVER (PARTITION BY service) AS of_service,
        count(*) OVER (PARTITION BY service, event_type, status_code) AS of_status
    FROM stored_events
)
SELECT
    service,
    event_type,
    status_class,
    count(*) AS event_count,
    count(*) / max(of_service) AS service_share,
    first(status_code ORDER BY of_status DESC, status_code) AS top_status,
    (event_type = 'request_failed' AND status_class = '2xx')
        OR (event_type = 'request_completed' AND status_class NOT IN ('2xx', 'none')) AS contradicts
FROM counted
GROUP BY ALL
