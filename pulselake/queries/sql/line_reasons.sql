-- One row per rejected line and reason.
SELECT unnest(errors) AS reason, line_id, file_name, producer, received_at, raw
FROM (${judged_lines})
