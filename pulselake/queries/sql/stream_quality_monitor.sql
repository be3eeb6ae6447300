SELECT
    producer,
    date_trunc('hour', received_at) AS hour_start,
    count(*) AS line_count,
    count(*) FILTER (NOT is_valid) AS rejected_count,
    avg((NOT is_valid)::INT) AS reject_rate,
    avg((outcome = 'malformed')::INT) AS parse_error_rate
FROM (${judged_lines})
GROUP BY ALL
