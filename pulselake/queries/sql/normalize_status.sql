SELECT
    line_id,
    status_code,
    CASE WHEN status_code_error IS NULL
        THEN coalesce(status_code NOT BETWEEN 200 AND 299, false) END AS is_error,
    status_code_error AS error_code
FROM (${checked_fields})
