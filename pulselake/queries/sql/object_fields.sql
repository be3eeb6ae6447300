-- Each object's known fields as structs of JSON type, text and stripped text; null if absent.
WITH entries AS (
    SELECT
        line_id,
        key,
        {
            'type': json_type,
            'text': text,
            'bare': regexp_replace(
                text, '^[\s\v\x1c-\x1f\x85\pZ]+|[\s\v\x1c-\x1f\x85\pZ]+$', '', 'g'
            )
        } AS field
    FROM (${json_entries})
)
SELECT
    line_id,
    any_value(field) FILTER (key = 'event_id') AS event_id,
    coalesce(
        any_value(field) FILTER (key = 'timestamp'), any_value(field) FILTER (key = 'event_ts')
    ) AS ts,
    any_value(field) FILTER (key = 'service') AS service,
    any_value(field) FILTER (key = 'event_type') AS event_type,
    any_value(field) FILTER (key = 'latency_ms') AS latency_ms,
    any_value(field) FILTER (key = 'status_code') AS status_code,
    any_value(field) FILTER (key = 'user_id') AS user_id,
    any_value(field) FILTER (key = 'processed_at') AS processed_at,
    any_value(field) FILTER (key = 'processed_by') AS processed_by
FROM (${decoded_lines}) LEFT JOIN entries USING (line_id)
WHERE outcome = 'object'
GROUP BY line_id
