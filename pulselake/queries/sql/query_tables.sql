WITH valid AS (
    SELECT date_trunc('hour', event_ts) AS hour_start, count(*) AS valid_rows
    FROM (${validate_events})
    WHERE service = 'payments'
    GROUP BY ALL
),
kept AS (FROM (${refreshed_events}) WHERE service = 'payments')
SELECT
    hour_start,
    valid_rows,
    count(event_ts) AS kept_rows,
    count(DISTINCT date_trunc('minute', event_ts)) AS metric_buckets,
    count(event_ts) AS metric_requests
FROM valid LEFT JOIN kept ON hour_start = date_trunc('hour', event_ts)
GROUP BY ALL
