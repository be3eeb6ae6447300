WITH calls AS (FROM (${logged_calls}) WHERE endpoint IN ('list_events', 'list_metrics')),
listed AS (
    SELECT 'list_events' AS endpoint, service, event_type, event_ts AS ts FROM stored_events
    UNION ALL
    SELECT 'list_metrics', service, NULL, bucket_start FROM (${with_bucket_start})
),
answers AS (
    SELECT request_id, count(*) AS n
    FROM calls AS c JOIN listed AS l ON c.endpoint = l.endpoint AND ts BETWEEN start_ts AND end_ts
    WHERE (c.service IS NULL OR c.service = l.service)
        AND coalesce(c.event_type = l.event_type, true)
    GROUP BY request_id
)
SELECT
    request_id,
    endpoint,
    unknown_service OR coalesce(
        endpoint = 'list_events'
        AND event_type NOT IN ('request_completed', 'request_failed', 'request_started'),
        false
    ) AS rejected,
    if(rejected, NULL, coalesce(n, 0)) AS result_rows
FROM calls LEFT JOIN answers USING (request_id)
