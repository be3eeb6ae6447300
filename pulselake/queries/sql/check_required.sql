-- Only presence and type are checked here, not the form of the text.
SELECT
    line_id,
    event_id_error,
    nullif(timestamp_error, 'format') AS timestamp_error,
    nullif(event_type_error, 'enum') AS event_type_error,
    user_id_error
FROM (${checked_fields})
