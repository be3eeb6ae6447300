-- Each line with its typed values and the list of its errors.
SELECT
    *,
    if(outcome = 'object', list_filter([
        'event_id:' || event_id_error,
        'timestamp:' || timestamp_error,
        'service:' || service_error,
        'event_type:' || event_type_error,
        'latency_ms:' || latency_ms_error,
        'status_code:' || status_code_error,
        'user_id:' || user_id_error,
        'processed_at:' || processed_at_error,
        'processed_by:' || processed_by_error
    ], lambda error: error IS NOT NULL), ['json:' || outcome]) AS errors,
    len(errors) = 0 AS is_valid
FROM (${decoded_lines}) LEFT JOIN (${checked_fields}) USING (line_id)
