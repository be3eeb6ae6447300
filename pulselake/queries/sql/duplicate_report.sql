WITH copies AS (
    SELECT
        event_id,
        event_ts,
        struct_pack(event_ts, service, event_type, latency_ms, status_code, user_id) AS version,
        event_ts = max(event_ts) OVER (PARTITION BY event_id) AS is_last
    FROM event_history
)
SELECT
    event_id,
    count(*) AS copy_count,
    count(DISTINCT version) AS version_count,
    min(event_ts) AS first_event_ts,
    max(event_ts) AS last_event_ts,
    count(DISTINCT version) FILTER (is_last) > 1 AS tied
FROM copies
GROUP BY event_id
HAVING count(*) > 1
