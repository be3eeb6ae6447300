WITH states AS (
    SELECT
        age,
        service,
        date_trunc('minute', event_ts) AS bucket_start,
        count(*) AS n,
        sum(coalesce(latency_ms, 0)) AS latency,
        count(*) FILTER (status_code NOT BETWEEN 200 AND 299) AS errors
    FROM (
        SELECT 'old' AS age, * FROM (${early_events})
        UNION ALL
        SELECT 'new', * FROM (${deduplicate_events})
    )
    WHERE service IS NOT NULL
    GROUP BY ALL
)
SELECT
    service,
    bucket_start,
    if(a.n IS NULL, 'insert', if(b.n IS NULL, 'delete', 'update')) AS change_type,
    a.n AS old_request_count,
    a.latency / a.n AS old_avg_latency_ms,
    a.errors / a.n AS old_error_rate,
    b.n AS new_request_count,
    b.latency / b.n AS new_avg_latency_ms,
    b.errors / b.n AS new_error_rate
FROM (FROM states WHERE age = 'old') AS a
FULL JOIN (FROM states WHERE age = 'new') AS b USING (service, bucket_start)
WHERE a.n IS DISTINCT FROM b.n OR a.latency <> b.latency OR a.errors <> b.errors
