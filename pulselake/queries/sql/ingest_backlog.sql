WITH waits AS (
    SELECT
        service,
        date_trunc('minute', event_ts) AS happened,
        date_trunc('minute', processed_at) AS loaded
    FROM event_history
    WHERE event_ts <= processed_at
),
periods AS (SELECT DISTINCT service, unnest([happened, loaded]) AS period_start FROM waits)
SELECT
    periods.*,
    count(*) FILTER (happened = period_start) AS happened_count,
    count(*) FILTER (loaded = period_start) AS loaded_count,
    count(*) FILTER (loaded > period_start) AS backlog_rows
FROM periods JOIN waits
    ON periods.service IS NOT DISTINCT FROM waits.service
    AND period_start BETWEEN happened AND loaded
GROUP BY ALL
