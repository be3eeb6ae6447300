WITH placed AS (
    SELECT key_name, ('0x' || left(md5(key_value), 8))::BIGINT % 16 AS bucket, count(*) AS n
    FROM (
        SELECT
            unnest(['service', 'user_id', 'event_id']) AS key_name,
            unnest([coalesce(service, ''), user_id, event_id]) AS key_value
        FROM event_history
    )
    GROUP BY ALL
),
buckets AS (
    SELECT unnest(['service', 'user_id', 'event_id']) AS key_name, range::INT AS bucket
    FROM range(16)
)
SELECT
    buckets.*,
    coalesce(n, 0) AS row_count,
    coalesce(n / sum(n) OVER (PARTITION BY key_name), 0) AS load_share,
    load_share * 16 AS load_factor
FROM buckets LEFT JOIN placed USING (key_name, bucket)
