SELECT
    line_id,
    event_id.type AS event_id_type,
    ts.type AS timestamp_type,
    service.type AS service_type,
    event_type.type AS event_type_type,
    latency_ms.type AS latency_ms_type,
    status_code.type AS status_code_type,
    user_id.type AS user_id_type,
    processed_at.type AS processed_at_type,
    processed_by.type AS processed_by_type
FROM (${object_fields})
