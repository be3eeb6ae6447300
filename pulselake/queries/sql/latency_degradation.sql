WITH samples AS (
    SELECT
        service,
        latency_ms,
        (epoch_us(event_ts) - epoch_us(max(event_ts) OVER ())) / 86400e6 + 1 AS days_after_cut
    FROM stored_events
    WHERE service IS NOT NULL AND latency_ms IS NOT NULL
)
SELECT
    service,
    count(*) AS sample_count,
    if(count(DISTINCT days_after_cut) > 1, regr_slope(latency_ms, days_after_cut), NULL)
        AS slope_ms_per_day,
    avg(latency_ms) FILTER (days_after_cut > 0) AS recent_avg_ms,
    avg(latency_ms) FILTER (days_after_cut <= 0) AS earlier_avg_ms,
    coalesce(slope_ms_per_day > 0 AND recent_avg_ms > 1.2 * earlier_avg_ms, false) AS degrading
FROM samples
GROUP BY service
