WITH scoped AS (
    SELECT unnest([service, NULL]) AS scope, event_ts, latency_ms, status_code
    FROM stored_events
    WHERE service IS NOT NULL
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY scope, date_trunc('minute', event_ts)) AS in_minute
    FROM scoped
)
SELECT
    grain,
    date_trunc(grain, event_ts) AS period_start,
    scope AS service,
    count(*) AS request_count,
    avg(coalesce(latency_ms, 0)) AS avg_latency_ms,
    avg(coalesce(status_code NOT BETWEEN 200 AND 299, false)::INT) AS error_rate,
    max(in_minute) AS peak_minute_count
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM counted)
GROUP BY ALL
