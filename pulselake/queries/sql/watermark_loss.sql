WITH marked AS (
    SELECT
        service,
        event_ts,
        max(event_ts) FILTER (event_ts <= processed_at) OVER (
            ORDER BY epoch_us(processed_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS mark
    FROM event_history
)
SELECT
    delay_minutes,
    service,
    count(*) AS row_count,
    count(*) FILTER (event_ts < mark - to_minutes(delay_minutes)) AS late_count,
    late_count / row_count AS late_share
FROM (SELECT *, unnest([1, 10, 60, 360, 1440]) AS delay_minutes FROM marked)
GROUP BY delay_minutes, service
