-- The retired version in the current columns.
SELECT
    event_key AS event_id,
    timezone('UTC', make_timestamp(epoch_ms * 1000)) AS event_ts,
    lower(service_name) AS service,
    'request_' || phase AS event_type,
    (latency_s * 1000)::BIGINT AS latency_ms,
    if(regexp_full_match(http_status, '[1-5][0-9][0-9]'), http_status, NULL)::BIGINT AS status_code,
    user_id,
    loaded_at AS processed_at,
    'v1' AS processed_by
FROM events_v1
