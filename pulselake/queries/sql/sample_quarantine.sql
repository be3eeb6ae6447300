SELECT
    reason,
    (row_number() OVER (PARTITION BY reason ORDER BY received_at DESC, line_id DESC))::INT
        AS example_no,
    count(*) OVER (PARTITION BY reason) AS reason_lines,
    * EXCLUDE (reason)
FROM (${line_reasons})
QUALIFY example_no <= 5
