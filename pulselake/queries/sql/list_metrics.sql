WITH metrics AS (
    SELECT
        service, event_date, event_hour, event_minute, bucket_start,
        request_count, avg_latency_ms, error_rate
    FROM (${with_bucket_start})
)
SELECT 'checkout_night' AS call_name, * FROM metrics
WHERE service = 'checkout'
    AND bucket_start BETWEEN '2025-02-28 22:00:30Z' AND '2025-03-01 10:05:00Z'
UNION ALL
SELECT 'last_day', * FROM metrics WHERE bucket_start >= '2025-03-03 00:00:00Z'
