SELECT
    received_at::DATE AS received_date,
    count(*) AS line_count,
    count(*) FILTER (is_valid) AS valid_count,
    count(*) FILTER (NOT is_valid) AS rejected_count,
    count(DISTINCT event_id) FILTER (is_valid) AS distinct_events,
    avg((NOT is_valid)::INT) AS reject_rate,
    avg((outcome = 'malformed')::INT) AS parse_error_rate,
    avg((latency_ms IS NULL)::INT) FILTER (is_valid) AS missing_latency_rate,
    avg((service IS NULL)::INT) FILTER (is_valid) AS missing_service_rate
FROM (${judged_lines})
GROUP BY ALL
