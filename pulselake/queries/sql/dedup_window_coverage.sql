SELECT
    window_minutes,
    count(event_id) AS row_count,
    count(DISTINCT event_id) AS distinct_ids,
    count(DISTINCT epoch_us(event_ts) // (window_minutes * 60000000::BIGINT) || '#' || event_id)
        AS kept_rows,
    kept_rows - distinct_ids AS missed_copies,
    if(row_count = distinct_ids, 1, (row_count - kept_rows) / (row_count - distinct_ids))
        AS caught_share
FROM unnest([1, 10, 60, 360, 1440]) AS lengths (window_minutes) LEFT JOIN event_history ON true
GROUP BY window_minutes
