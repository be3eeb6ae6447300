WITH retired AS (
    SELECT * FROM (${upgraded_events})
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY event_ts DESC, service DESC NULLS LAST, event_type DESC,
            latency_ms DESC NULLS LAST, status_code DESC NULLS LAST, user_id DESC,
            processed_at DESC, processed_by DESC
    ) = 1
),
compared AS (
    SELECT
        event_id,
        b.event_id IS NULL AS is_missing,
        list_filter([
            if(epoch_us(a.event_ts) <> epoch_us(b.event_ts) // 1000 * 1000, 'event_ts', NULL),
            if(a.service IS DISTINCT FROM b.service, 'service', NULL),
            if(a.event_type IS DISTINCT FROM b.event_type, 'event_type', NULL),
            if(a.latency_ms IS DISTINCT FROM b.latency_ms, 'latency_ms', NULL),
            if(a.status_code IS DISTINCT FROM b.status_code, 'status_code', NULL),
            if(a.user_id IS DISTINCT FROM b.user_id, 'user_id', NULL)
        ], lambda name: name IS NOT NULL AND b.event_id IS NOT NULL) AS differences
    FROM retired AS a LEFT JOIN (${deduplicate_events}) AS b USING (event_id)
)
SELECT
    event_id,
    if(is_missing, 'only_v1', if(len(differences) > 0, 'different', 'same')) AS outcome,
    differences
FROM compared
