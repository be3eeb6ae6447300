SELECT * FROM event_history
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY event_ts DESC, service DESC NULLS LAST, event_type DESC, latency_ms DESC NULLS LAST,
        status_code DESC NULLS LAST, user_id DESC, processed_at DESC, processed_by DESC
) = 1
