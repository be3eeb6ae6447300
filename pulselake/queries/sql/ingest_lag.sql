SELECT
    date_trunc('hour', processed_at) AS hour_start,
    count(*) AS row_count,
    count(*) FILTER (lag < 0) AS early_count,
    count(*) FILTER (lag > 600) AS late_count,
    quantile_cont(lag, 0.5) AS p50_seconds,
    quantile_cont(lag, 0.99) AS p99_seconds,
    max(lag) AS max_seconds
FROM (SELECT *, (epoch_us(processed_at) - epoch_us(event_ts)) / 1e6 AS lag FROM event_history)
GROUP BY ALL
