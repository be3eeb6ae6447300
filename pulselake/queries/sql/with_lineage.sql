SELECT
    line_id,
    if(is_valid, 'events_valid', 'events_invalid') AS target_table,
    coalesce(if(is_valid, processed_at, NULL), TIMESTAMPTZ '2025-03-05 00:00:00Z') AS processed_at,
    coalesce(if(is_valid, processed_by, NULL), 'event-loader') AS processed_by
FROM (${judged_lines})
