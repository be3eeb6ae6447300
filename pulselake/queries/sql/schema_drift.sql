SELECT
    key AS field_name,
    json_type,
    key IN (
        'event_id', 'timestamp', 'event_ts', 'service', 'event_type', 'latency_ms', 'status_code',
        'user_id', 'processed_at', 'processed_by'
    ) AS known,
    count(*) AS line_count,
    count(DISTINCT producer) AS producer_count,
    min(received_at) AS first_seen,
    max(received_at) AS last_seen
FROM (${json_entries}) JOIN event_lines USING (line_id)
GROUP BY ALL
