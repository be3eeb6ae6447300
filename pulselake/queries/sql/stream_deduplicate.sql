SELECT date_trunc('hour', event_ts) AS window_start, * FROM event_history
WHERE abs(epoch_us(event_ts) - epoch_us(processed_at)) <= 600000000
QUALIFY row_number() OVER (
    PARTITION BY window_start, event_id
    ORDER BY event_ts DESC, service DESC NULLS LAST, event_type DESC, latency_ms DESC NULLS LAST,
        status_code DESC NULLS LAST, user_id DESC, processed_at DESC, processed_by DESC
) = 1
