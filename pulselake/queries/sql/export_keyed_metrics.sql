SELECT
    service || '#'
        || translate(strftime(bucket_start, '%Y-%m-%dT%H:%M'), '0123456789', '9876543210')
        AS row_key,
    service, bucket_start, request_count, avg_latency_ms, error_rate
FROM (${with_bucket_start})
