WITH rejudged AS (
    SELECT
        *,
        list_filter(errors, lambda error: error <> 'service:enum' OR service <> 'shipping')
            AS still,
        len(still) = 0 AS recovered
    FROM (${judged_lines})
    WHERE NOT is_valid
)
SELECT
    line_id,
    recovered,
    if(recovered, event_id, NULL) AS event_id,
    if(recovered, event_ts, NULL) AS event_ts,
    if(recovered, service, NULL) AS service,
    if(recovered, event_type, NULL) AS event_type,
    if(recovered, latency_ms, NULL) AS latency_ms,
    if(recovered, status_code, NULL) AS status_code,
    if(recovered, user_id, NULL) AS user_id,
    still AS errors
FROM rejudged
