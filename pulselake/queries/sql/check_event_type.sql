SELECT
    line_id,
    if(event_type_error IS NULL, event_type, NULL) AS event_type,
    event_type_error AS error_code
FROM (${checked_fields})
