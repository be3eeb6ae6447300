WITH totals AS (SELECT producer AS sender, count(*) AS producer_lines FROM event_lines GROUP BY ALL)
SELECT
    producer,
    reason,
    count(*) AS line_count,
    producer_lines,
    count(*) / producer_lines AS reason_rate,
    min(received_at) AS first_seen,
    max(received_at) AS last_seen
FROM (${line_reasons}) JOIN totals ON producer IS NOT DISTINCT FROM sender
GROUP BY producer, reason, producer_lines
